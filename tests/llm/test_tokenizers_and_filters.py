"""Encoding, tokenizer alignment and the filter audit against plain-Python versions, with odd rows."""

import base64
import hashlib
import os
import random
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import permutations

import pytest
import tiktoken
from pyspark.sql import functions as F

from lurelake.llm import alignment, bpe, filter_audit

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark, odd):
    """Documents with nulls, repeated rows and copies, and columns whose names clash with those of the operators."""
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "source")
    texts = ["", None, " ", "  two  spaces \n\t and lines\r\n ", "▁ a ▁b", "<|endoftext|> <s> it's", "a\x00b \x1c c\x85d　e",
             "漢字かな交じり文 😀😀 ½", "x" * 20_000, "word " * 10_000, "The same text", "The same text", "#TAG " * 250]
    extra = [(9000 + k, text, random.Random(k).choice(["s1", "", None])) for k, text in enumerate(texts)]
    extra += [(9000, "", "s1"), (None, "The same text", "s1"), (9010, "The same text", "s2")]
    clashing = {name: F.lit("old") for name in ("ids", "digest", "failed", "n", "pair", "block", "good", "copies")}
    return rows.unionByName(spark.createDataFrame(extra, rows.schema)).withColumns(clashing).cache()


def test_encoding_equals_the_published_encoder_and_decodes(spark, docs):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_texts(docs, RANKS)
    assert encoded.count() == docs.count()
    for row in encoded.collect():
        assert row["ids"] == other.encode_ordinary(row["text"] or "")
    decoded = bpe.decode_ids(encoded, RANKS).select("text", "decoded").collect()
    assert all(row["decoded"] == (row["text"] or "").encode() for row in decoded)
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), RANKS), RANKS).count() == 0


def test_long_matches_equal_the_published_encoder():
    codec = bpe.Codec(open(RANKS).read())
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    for letters in ("a", "ab", "abcdefghijklmnop", "aé漢"):
        text = "".join(random.Random(3).choices(letters, k=20_000))
        assert codec.encode(text).tolist() == other.encode_ordinary(text)


def linked(a, b):
    """Groups and links of tokens given as (id, bytes), by comparing all byte ranges near each other."""
    def ranges(tokens):
        at, out = 0, []
        for i, token in tokens:
            out.append((i, at, at + len(token)))
            at += len(token)
        return out

    a, b = ranges(a), ranges(b)
    owner = {byte: k for k, (_, begin, end) in enumerate(b) for byte in range(begin, end)}
    links = [(i, b[k][0]) for i, begin, end in a for k in sorted({owner[byte] for byte in range(begin, end)})]
    shared = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = [([], []) for _ in shared]
    for side, tokens in enumerate((a, b)):
        for i, _, end in tokens:
            groups[bisect_left(shared, end)][side].append(str(i))
    return ";".join(f"{','.join(a)}|{','.join(b)}" for a, b in groups), links


def test_alignment_equals_a_comparison_of_whole_texts(spark, docs, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 5_000)
    files = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    chosen = docs.where("doc_id is null or doc_id % 4 = 0 or doc_id >= 9000 and length(text) < 15000")
    spelling = alignment.byte_spelling()
    assert set(spelling) == set(first.pre_tokenizer.alphabet()) and decoders.ByteLevel().decode(["Ġ"]) == " "
    rows, seen, documents = chosen.collect(), {}, Counter()
    for row in rows:
        text = row["text"] or ""
        if text not in seen:
            a = [(i, bytes(spelling[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            b = [(i, bytes.fromhex(p[3:5]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
            whole = (" " + text).encode()
            same = text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole
            seen[text] = (len(a), len(b), *linked(a, b)) if same else None
        if seen[text]:
            documents.update(set(seen[text][3]))
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    got = alignment.measure_alignment(chosen, *files).collect()
    expected = []
    for row in rows:
        found = seen[row["text"] or ""]
        if found:
            n_a, n_b, groups, links = found
            expected.append((row["doc_id"], n_a, n_b, groups.count("|"), len(links),
                             sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links),
                             hashlib.sha256(groups.encode()).hexdigest()))
        else:
            expected.append((row["doc_id"], 0, 0, 0, 0, 0, 0, ""))
    assert Counter(map(tuple, got)) == Counter(expected)
    assert sum(r["n_links"] == 0 for r in got) < len(got) / 2
    assert alignment.measure_alignment(docs.limit(0), *files).count() == 0


def test_audit_equals_applying_the_filters_in_every_order(spark, docs):
    rows = [(r["doc_id"], r["text"] or "", r["source"] or "") for r in docs.collect()]
    marks = [(i, i % 2, (i // 2) % 2) for i, *_ in rows if i is not None and i % 5] + [(9001, 1, 1), (9001, 0, None), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text] = min(i, smallest.get(text, i))
    fails = []
    for i, text, part in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text)
        failed = "".join(name for name, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search("[#$%&*|]", text), i is not None and i > smallest[text])) if bad)
        good, toxic = (any(m[0] == i and m[k] == 1 for m in marks if i is not None) for k in (1, 2))
        fails.append((part, failed, good, toxic))
    expected = {}
    for part in {p for p, *_ in fails}:
        own, shapley = [f for f in fails if f[0] == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                out = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                failing = [f for f in own if name in f[1]]
                shapley[name] += len(out)
                expected[part, order, step] = [len(left), len(out), len(failing) - len(out), sum(f[1] == name for f in own),
                                               sum(f[2] for f in out), sum(f[3] for f in out)]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    got = filter_audit.audit_filters(docs, labels, F.col("source")).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == expected and len(got) == len(expected)
    assert filter_audit.audit_filters(docs.limit(0), labels, F.col("source")).count() == 0


def test_a_field_holds_any_count_without_overflow():
    import pyarrow as pa

    most = 2**55
    table = filter_audit.add_up(pa.table({"part": ["p"] * 2, "failed": [3, 31], "good": [True, False], "toxic": [False] * 2, "n": [most, 5]}))
    first = table.filter(pa.compute.equal(table["filter_order"], "ABCDE")).to_pylist()
    assert [r["removed"] for r in first] == [most + 5, 0, 0, 0, 0]
    assert [r["redundant"] for r in first] == [0, most + 5, 5, 5, 5]
    assert first[0]["shapley"] == 60 * most + 24 * 5  # half of the orders, and a fifth
