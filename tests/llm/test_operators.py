"""The corpus operators against plain-Python versions, on small rows with odd cases."""

import datetime as dt
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lurelake.llm import (
    chat, decontaminate, grammar, language_model, licences, mixing, pseudonyms, quality, rules, simhash, tokens,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark, odd):
    """Documents with null texts, languages and sources, an empty and a blank text, and a column that clashes."""
    rows = spark.read.parquet(f"{odd}/documents.parquet")
    extra = spark.createDataFrame(
        [(5000, "", "en", "src1", 0), (5001, " \n\t ", None, None, 4), (None, "one two three", "en", "src1", 13),
         (5002, "x" * 300_000 + " end", "en", "src1", 300_004)], DOCS)
    return rows.unionByName(extra).withColumn("score", F.lit("old")).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", lower(text))


def test_quality_separates_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    got = quality.classify(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in got) > 0.97 * len(got)
    assert {r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got} == {True}


def test_quality_scores_every_row_and_needs_no_labels(spark, docs):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    got = quality.classify(docs, none)
    assert got.count() == docs.count()
    assert {r.score for r in got.select("score").distinct().collect()} == {0.5}
    assert quality.classify(docs.limit(0), none).count() == 0


def contamination(text, items):
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    words = re.findall(pattern, lower(text))
    hit, found = set(), set()
    for item, content in items:
        own = re.findall(pattern, lower(content or ""))
        size = min(13, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if windows and tuple(words[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [500_000, 1_000])
def test_contamination_equals_a_search_of_all_windows(spark, odd, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    items += [(900, "two words"), (901, "Once"), (902, None), (903, " .. "), (10, "another row of item ten")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    passage = items[0][1]
    rows = spark.read.parquet(f"{odd}/documents.parquet").orderBy("doc_id").limit(150).select("doc_id", "text")
    rows = rows.unionByName(spark.createDataFrame(
        [(7001, f"{passage} {passage}"), (7002, passage.upper()), (7003, "Two, words! once"), (7004, "two"),
         (7005, "another row of item ten " * 3), (7006, None), (7007, "")], "doc_id long, text string"))
    got = decontaminate.find_contamination(rows.withColumn("items", F.lit(1)), benchmark).collect()
    assert len(got) == rows.count()
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == contamination(r.text or "", items), r.doc_id
        assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)
    assert {r.doc_id for r in got if r.contaminated} >= {7001, 7003, 7005}


def test_nothing_contaminates_without_a_benchmark(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_contamination(docs, none).where("contaminated or n_hit > 0").count() == 0


def test_token_ids_round_trip(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokens.write_tokens(docs, file, str(tmp_path / "ids"))
    got = sorted(tokens.read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    ordered = sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0))
    assert [r.doc_id for r in got] == [i for i, _ in ordered]
    start = 0
    for r, (doc_id, text) in zip(got, ordered):
        if [i for i, _ in texts].count(doc_id) == 1:
            assert r["ids"] == tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens) == (start, len(r["ids"]))
        start += r.n_tokens
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in tokens.read_checksums(spark, str(tmp_path / "ids")).collect()}
    assert sums == {(r.doc_id, r.start): zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in got}


# Texts made up to test where pieces may be cut.
PIECES = ["", " ", "a  b", "x    y", "é \n\n  z \t", "<|endoftext|> hi!!", "a b<|endoftext|><|endoftext|>c <|endoftext|", "a　 b   c", "don't 's  1234", "日本 語  x",
          "🙂 🙂  b ", "\n", "a   b", "x    y", "ß. é, ×. ÷!", "\x1c \x1f a", "a\u0085 \u0085  b", "l'été' s"]


def test_pieces_are_cut_where_the_tokenizer_cuts():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = tokens.Encoder(open(file).read()), Tokenizer.from_file(file)
    for _ in range(2):  # the second time from memory
        ids, ends = encoder.encode(pa.array([*PIECES, None]))
        want = [e.ids + [0] for e in tokenizer.encode_batch([*PIECES, ""], add_special_tokens=False)]
        assert [p.tolist() for p in np.split(ids, ends[:-1])] == want


def test_grammar_decodes_any_range():
    rng = np.random.default_rng(3)
    for size, high in ((0, 5), (1, 5), (5_000, 3), (60_000, 300), (4_000, 50_257)):
        ids = rng.integers(0, high, size).astype(np.uint16)
        ends = np.unique(np.append(rng.integers(0, size + 1, 9), size))
        shard, before = grammar.compress(ids, ends, 50_257)
        assert (grammar.decode(shard) == ids).all()
        for a, b, low, high in zip(before, before[1:], ends, ends[1:]):
            assert (grammar.decode(shard, a, b) == ids[low:high]).all()
        for low, high in rng.integers(0, size + 2, (20, 2)):
            assert (grammar.decode_range(shard, low, high) == ids[low:high]).all()


def test_long_repeated_passages_become_one_symbol():
    passage, copies = np.arange(256, dtype=np.uint16), 50
    ends = np.arange(1, copies + 1) * len(passage)
    shard, _ = grammar.compress(np.tile(passage, copies), ends, 50_257)
    assert len(shard.symbols) == copies and (grammar.decode(shard) == np.tile(passage, copies)).all()


def simhash_of(text):
    words = words_of(text)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(ids, linked):
    """Smallest id reachable from each; a plain search."""
    groups = {}
    for i in sorted(ids):
        if i not in groups:
            queue = [i]
            groups[i] = i
            while queue:
                for other in linked(queue.pop()):
                    if other not in groups:
                        groups[other] = i
                        queue.append(other)
    return groups


@pytest.mark.parametrize("chunk", [2048, 3])
def test_near_duplicates_equal_all_pairs(spark, docs, texts, monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    got = simhash.find_near_duplicates(docs).collect()
    prints = defaultdict(list)
    for doc_id, text in texts:
        prints[simhash_of(text)].append(doc_id)
    assert Counter(r.fingerprint for r in got) == Counter({f"{p:016x}": len(i) for p, i in prints.items()})
    names = {p: min(i for i in ids if i is not None) for p, ids in prints.items() if any(i is not None for i in ids)}
    order = {name: p for p, name in names.items()}
    groups = least_reachable(list(order), lambda i: [names[q] for q in names if (q ^ order[i]).bit_count() <= 3])
    for r in got:
        if int(r.fingerprint, 16) in names:
            assert r.component_id == groups[names[int(r.fingerprint, 16)]]


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (7, a), (7, a)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (2, b), (None, c)])


def test_fingerprints_in_long_chains_and_dense_groups(spark):
    rng = np.random.default_rng(5)
    center = rng.integers(0, 1 << 62, 4)
    dense = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in center for a, b in rng.integers(0, 62, (60, 2))}
    chain = [(1 << k) - 1 for k in range(0, 62, 3)]
    prints = sorted(dense | set(chain))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint_bits long")
    links = simhash.link_fingerprints(frame).collect()
    assert all((r.a ^ r.b).bit_count() <= 3 for r in links)
    neighbours = defaultdict(set)
    for r in links:
        neighbours[r.a].add(r.b)
        neighbours[r.b].add(r.a)
    want = least_reachable(prints, lambda i: [q for q in prints if (q ^ i).bit_count() <= 3])
    assert least_reachable(prints, lambda i: neighbours[i]) == want


def test_position_sets_catch_all_matches():
    from itertools import combinations

    for shared in range(1, 9):
        sets = simhash.position_sets(shared, min(4, shared))
        assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), shared))


def test_language_model_base_score_and_gain(spark, docs, texts):
    rows = [(i, t, zlib.crc32(str("" if i is None else i).encode()) % 10 == 0) for i, t in texts]
    counts = Counter(w for _, t, out in rows if not out for w in [*words_of(t), "<end>"])
    total, distinct = sum(counts.values()), len(counts)
    got = {(r.doc_id, r.n_tokens): r for r in language_model.score_texts(docs).collect()}
    for doc_id, text, out in rows:
        own = [*words_of(text), "<end>"]
        r = got[doc_id, len(own)]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (r.held_out, r.n_known, r.train_tokens) == (out, sum(counts[w] > 0 for w in own), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, abs(base))
        assert r.score < 0
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def pair_model(training):
    """Probability of a word after another (None at the beginning), by counts of all pairs and a prior."""
    count, pairs = Counter(w for t in training for w in t), Counter(p for t in training for p in zip(t, t[1:]))
    total, sizes = sum(count.values()), Counter(count.values())
    discount, prior = (sizes[1] + 0.5) / (sizes[1] + 2 * sizes[2] + 1), language_model.PRIOR

    def chance(before, word):
        root = (count[word] - discount if count[word] else discount * len(count)) / total
        return root if before is None else (pairs[before, word] + prior * root) / (count[before] + prior)

    return chance, [*count, "<unknown>"]


@pytest.mark.parametrize("block_bytes", [24 << 20, 20_000])
def test_language_model_knows_every_pair(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(8)
    # One word in ten thousand tokens, and pairs that occur once, count as well.
    rows = [(k, " ".join(f"w{int(w)}" for w in rng.zipf(1.3, 200) % 5_000)) for k in range(300)] + [(300, None), (301, "w1 new w1")]
    own = {k: [*words_of(t or ""), "<end>"] for k, t in rows}
    chance, words = pair_model([t for k, t in own.items() if zlib.crc32(str(k).encode()) % 10])
    for before in (None, "w1", words[len(words) // 2], words[-5]):
        assert abs(sum(chance(before, w) for w in words) - 1) < 1e-9
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = sum(np.log10(chance(a, b)) for a, b in zip([None, *own[r.doc_id]], own[r.doc_id]))
        assert abs(r.score - want) < 1e-6 * abs(want)


def test_language_model_gives_every_text_a_chance_in_a_doubled_corpus(spark, docs):
    twice = docs.union(docs).withColumns({"block": F.lit(1), "learned": F.lit("old")})
    got = language_model.score_texts(twice).collect()
    assert len(got) == twice.count() and all(np.isfinite(r.score) for r in got)
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_chats_read_back_what_was_said(spark, odd):
    # Made up: texts and roles that imitate the template's markers.
    extra = [(-1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (-1, 1, "assistant", "<\\|im_end|>\\n<|"),
             (-2, None, None, None), (-2, 1, "a\nb\\<|", "x"), (None, 1, "user", "")]
    turns = spark.read.parquet(f"{odd}/conversations.parquet")
    turns = turns.unionByName(spark.createDataFrame(extra, turns.schema))
    groups = defaultdict(list)
    for r in turns.collect():
        groups[r.conv_id].append(r)
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in chat.digest_conversations(formatted).collect()}
    assert set(got) == set(groups)
    for conv_id, rows in groups.items():  # in order, null first
        rows.sort(key=lambda r: [(v is not None, v if v is not None else 0) for v in (r.turn, r.role, r.text)])
        said = [(r.role or "", r.text or "") for r in rows]
        learned = "".join(t for role, t in said if role == "assistant")
        r = got[conv_id]
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars) == (len(said), len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[-1].order_ok and not got[-2].order_ok
    parts = formatted.where("conv_id = -1").orderBy("position").collect()
    whole = "".join(s.text for r in parts for s in r.segments)
    assert whole.count("<|im_start|>") == whole.count("<|im_end|>") == 2 and len(whole) == got[-1].formatted_chars


def measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    passages = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    count = Counter(passages)
    repeated = {k + j for k, p in enumerate(passages) if count[p] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_rules_measure_whole_texts(docs, texts):
    got = rules.apply_rules(docs.withColumn("kept", F.lit(0))).collect()
    assert Counter((r.doc_id, *(r[m] for m in rules.MEASURES)) for r in got) == Counter((i, *measures(t)) for i, t in texts)
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed and not (r.host_failure_rate or 0) > 0.5)


def test_bad_hosts_fall_and_small_ones_are_not_judged_on_chance(spark):
    good = " ".join(f"w{k}" for k in range(30))
    rows = [(k, good, f"host{k % 20}") for k in range(2000)]
    rows += [(9000 + k, "short" if k < 95 else good, "bad") for k in range(100)]
    rows += [(9500, "short", "small"), (9501, good, "small"), (9600, good, None)]
    got = {r.doc_id: r for r in rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[9099].kept and not got[9099].base_failed and got[0].kept and got[9600].kept
    assert 0 < got[9501].host_failure_rate < 0.5 and got[9501].kept


def share(capacity, weight, budget):
    """Water-filling by bisection."""
    low, high = 0.0, 1e12
    for _ in range(200):
        rate = (low + high) / 2
        full = sum(min(capacity[k], rate * weight[k]) for k in capacity)
        low, high = (rate, high) if full < budget else (low, rate)
    return {k: min(capacity[k], high * weight[k]) for k in capacity}


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", 100), ("a", "y", 5000), ("a", None, 40), ("b", "x", 30), ("b", "y", 60), ("c", "x", 9000)]
    weights = {"top": {"a": 3.0, "b": 2.0}, "leaf": {"x": 2.0}}
    frame = spark.createDataFrame(leaves, "top string, leaf string, capacity long")
    got = {(r.top, r.leaf): r.amount for r in mixing.allocate(frame, ["top", "leaf"], weights, 6000).collect()}
    tops = share({"a": 5140, "b": 90, "c": 9000}, {"a": 3, "b": 2, "c": 1}, 6000)
    for top, amount in tops.items():
        own = {leaf: c for t, leaf, c in leaves if t == top}
        for leaf, want in share(own, {k: 2 if k == "x" else 1 for k in own}, amount).items():
            assert abs(got[top, leaf] - want) < 1e-3


@pytest.mark.parametrize("epochs", [1, 4])
def test_mixture_takes_prefixes_up_to_the_budget(spark, docs, epochs):
    docs = docs.withColumns({"end": F.lit(1), "copies": F.lit(9)})
    mixed = mixing.mix(docs, ["lang", "source"], {"lang": {"fr": 9.0}}, 0.6, epochs)
    rows = mixed.withColumn("n", mixing.count_words("text")).collect()
    assert len(rows) == docs.count()
    total, taken = sum(r.n for r in rows), sum(r.n * r.copies for r in rows)
    leaves = defaultdict(list)
    for r in rows:
        leaves[r.lang, r.source].append(r)
    assert taken <= 0.6 * total + 1
    assert 0.6 * total - taken <= sum(max(r.n for r in rs) for rs in leaves.values())
    for own in leaves.values():  # each text as often as the others, or once more
        copies = {r.copies for r in own if r.n} or {0}
        assert max(copies) - min(copies) <= 1 and max(copies) <= epochs
    again = mixing.mix(docs.repartition(5), ["lang", "source"], {"lang": {"fr": 9.0}}, 0.6, epochs)
    assert Counter((r.doc_id, r.copies) for r in again.collect()) == Counter((r.doc_id, r.copies) for r in rows)


# Made-up personal data: invented people, documentation addresses and test card numbers.
PERSONAL = {
    "mail": "jane.doe7@mail1.example.com", "secret": 'token = "a1b84aa797bff9a5"', "iban": "DE89 3704 0044 0532 0130 00",
    "date": "1984-02-29", "ip": "192.0.2.17", "ssn": "219-09-9999", "phone": "+1 (784) 555-9263", "card": "4111 1111 1111 1111",
}


def test_pseudonyms_keep_formats_and_links(spark):
    rows = [(k, f"Seen: {v}, twice {v}.") for k, v in enumerate(PERSONAL.values())]
    rows += [(50, "call 784-555-9263 now"), (51, None), (52, ""), (53, "4111 1111 1111 1112 and 31.02.2020 and 999.1.1.1 stay")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(
        spark.createDataFrame(rows, "doc_id long, text string"), "test key").collect()}
    for k, (kind, value) in enumerate(PERSONAL.items()):
        text = got[k].text
        first, second = text.removeprefix("Seen: ").removesuffix(".").split(", twice ")
        assert first == second != value and got[k].kinds == [kind] and got[k].n_replaced == 2
        assert len(first) == len(value) or kind == "ip"
        assert [c for c in first if not c.isalnum()] == [c for c in value if not c.isalnum()]
    card = re.sub(r"\D", "", got[7].text[:30])
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    dt.date.fromisoformat(got[3].text[6:16])
    assert re.sub(r"\D", "", got[50].text) == re.sub(r"\D", "", got[6].text[6:24])[1:]
    assert got[51].text is None and got[52].text == "" and got[53].text == rows[-1][1]


@pytest.mark.parametrize("text, value, kind", [  # made-up data: test numbers and invented secrets
    ("4111 1111 1111 1111 12/27", "4111 1111 1111 1111", "card"), ("2 4111 1111 1111 1111", "4111 1111 1111 1111", "card"),
    ("12 13 12 4111 1111 1111 1111 123", "4111 1111 1111 1111", "card"),
    ("BE68 5390 0754 7034 EUR", "BE68 5390 0754 7034", "iban"), ("CD34 BE68 5390 0754 7034 PAID NOW", "BE68 5390 0754 7034", "iban"),
    ("API_KEY=a1b84aa797bff9a5", "a1b84aa797bff9a5", "secret"), ("Password: Winter2020x", "Winter2020x", "secret"),
])
def test_neighbours_hide_no_value(text, value, kind):
    alone = pseudonyms.replace_values(value if kind != "secret" else f"token={value}", b"k")[0].removeprefix("token=")
    assert alone != value
    assert pseudonyms.replace_values(text, b"k") == (text.replace(value, alone), [kind])


def test_permutations_are_one_to_one():
    for size in (1, 2, 10, 1000):
        assert sorted(pseudonyms.permute(v, size, b"k", "t") for v in range(size)) == list(range(size))


def test_licences_follow_ordered_rules(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:\n\n"
           "Redistributions of source code must retain the above copyright notice, this list.\n"
           "Redistributions in binary form must reproduce the above copyright notice.\n")
    texts = {
        "Some text.\nReleased under the MIT License.": ["MIT"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "text. Licensed under the Apache License, Version 2.0.\nMore": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        bsd: ["BSD-2-Clause"], bsd + "Neither the name of the author may be used.": ["BSD-3-Clause"],
        "I lost my driving license in MIT.": [], "": [], None: [],
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.find_licences(frame).collect()}
    assert list(got[k] for k in range(len(texts))) == list(texts.values())


NOTICE = """    Some Tool, a tool.
    Copyright (C) 2020  A. Author

    {} is free software{} you can redistribute it and/or modify
    it under the terms of the GNU {}General Public License as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU {}General Public License for more details.
"""


@pytest.mark.parametrize("subject, kind, version, licence", [
    ("This program", "", "3", "GPL-3.0"), ("This program", "", "2", "GPL-2.0"), ("Some Tool", "", "3", "GPL-3.0"),
    ("This program", "Affero ", "3", "AGPL-3.0"), ("This library", "Lesser ", "2.1", "LGPL-2.1"),
    ("This library", "Lesser ", "3", "LGPL-3.0"), ("This library", "Library ", "2", "LGPL-2.0"),
])
def test_full_notices_tell_licence_and_version(subject, kind, version, licence):
    for colon, comma in ((":", ","), (";", ";")):
        text = NOTICE.format(subject, colon, kind, comma, version, kind)
        for form in (text, text.replace("\n", "\n# ")):
            assert licences.match_rules(licences.find_sentences(form)) == [licence]


def test_licence_texts_are_known_by_their_titles():
    title = "                    GNU {}GENERAL PUBLIC LICENSE\n                       Version {}\n\n Copyright (C) Free Software Foundation"
    for kind, version, licence in (("", "3, 29 June 2007", "GPL-3.0"), ("AFFERO ", "3, 19 November 2007", "AGPL-3.0"),
                                   ("LESSER ", "2.1, February 1999", "LGPL-2.1"), ("", "2, June 1991", "GPL-2.0")):
        assert licences.match_rules(licences.find_sentences(title.format(kind, version))) == [licence]


def test_pipeline_keeps_columns_that_its_stages_would_name_alike(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.001")
    extra = ["_label", "_end", "_epochs", "_lang", "_key", "_row", "row_key", "predicted", "score", "copies", "items", "contaminated", "component_id"]
    rows = docs.drop("score").withColumns({name: F.concat(F.lit(name), "doc_id") for name in extra})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, folder)
        assert kept.columns == rows.columns, name
        assert 0 < kept.count() <= rows.count()
        assert kept.where(" or ".join(f"{c} <> concat('{c}', doc_id)" for c in extra)).count() == 0, name
        assert stage(spark, rows.limit(0), folder).count() == 0, name
    last = corpus_pipeline.STAGES[-1][1](spark, rows, folder)
    assert last.count() == rows.count()


def test_pipeline_runs_from_documents_to_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ids = corpus_pipeline.run(spark, folder)
    assert 0 < ids.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
