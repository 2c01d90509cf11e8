"""What each filter of a chain removes, in every order of the filters.

Each document has a mask: the filters that it fails. A mask says what happens to
the document at each step of each order, so it maps to one big integer with a
64-bit field for each of these steps. The integers of a part of the corpus are added
up, and each field then holds the number of documents for its step. A field can't
overflow, since a table has fewer than 2**64 rows. Equal masks are counted first,
so a part needs at most a few additions for each mask, however large it is.

Five filters judge a text, here named by letters: A fewer than 200 words; B fewer
than half of the words distinct; C more than 2 % capital letters A-Z; D one of the
signs ``#$%&*|``; E the same text as a document with a smaller id. Words are runs of
characters other than ASCII white space.

Null texts and null parts are empty. Rows that share the smallest id of their text
all pass E, as do rows without an id. Other columns than doc_id, text and the part
are not read, so their names don't matter. An empty table has no parts and no rows.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelake.llm.scan import add_columns, find_words, text_bytes
from lurelake.session import store

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
MIN_WORDS = 200
SIGNS = np.isin(np.arange(256), list(b"#$%&*|"))
FIELD_BYTES = 8
MASK_FIELD = T.StructField("failed", T.IntegerType())
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
OUTCOMES = f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in COUNTS)}"


def judge_texts(texts: pa.Array) -> np.ndarray:
    """For each text, the mask of the filters A to D that it fails."""
    (data, begin), words = text_bytes(texts), find_words(texts, fold_case=False)

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[begin])

    n_words = np.diff(words.first)
    distinct = np.array([len(np.unique(words.code[a:b])) for a, b in zip(words.first, words.first[1:])], np.int64)
    characters = count((data & 0xC0) != 0x80) - 1  # text_bytes adds a line end to each text
    capitals = count((data >= ord("A")) & (data <= ord("Z")))
    fails = (n_words < MIN_WORDS, 100 * distinct < 50 * n_words, 100 * capitals > 2 * characters, count(SIGNS[data]) > 0)
    return sum(failed.astype(np.int32) << k for k, failed in enumerate(fails))


def judge(docs: DataFrame, part: Column) -> DataFrame:
    """doc_id, ``part`` and the mask ``failed`` of each document."""
    rows = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    judged = store(add_columns(
        rows, lambda some: [pa.array(judge_texts(some["text"]))], [MASK_FIELD], ["doc_id", "part", "digest"]
    ), "judged-texts")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    # Joined by the id too, so the copies of one text spread over all tasks.
    repeated = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    mask = F.col("failed") + F.when(repeated, 1 << FILTERS.index("E")).otherwise(0)
    return judged.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", mask.alias("failed"))


@cache
def map_mask(mask: int) -> tuple[int, int]:
    """A mask as two big integers: a field is 1 where its step removes the document, or would if an earlier one hadn't."""
    removed = redundant = 0
    for number, order in enumerate(ORDERS):
        failing = [step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1]
        fields = [1 << 8 * FIELD_BYTES * (number * len(FILTERS) + step) for step in failing]
        removed += sum(fields[:1])
        redundant += sum(fields[1:])
    return removed, redundant


def unpack(total: int) -> np.ndarray:
    """The fields of a sum, a row for each order and a column for each step."""
    size = len(ORDERS) * len(FILTERS)
    return np.frombuffer(total.to_bytes(size * FIELD_BYTES, "little"), "<i8").reshape(len(ORDERS), len(FILTERS))


def add_up(masks: pa.Table) -> pa.Table:
    """All outcomes of one part from its masks, with ``n`` documents for each mask and pair of labels."""
    rows = masks.to_pylist()

    def total(outcome: int, chosen=lambda row: True) -> np.ndarray:
        return unpack(sum(row["n"] * map_mask(row["failed"])[outcome] for row in rows if chosen(row)))

    removed = total(0)
    filters = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    shapley = np.zeros(len(FILTERS), np.int64)
    np.add.at(shapley, filters, removed)
    counts = [
        sum(row["n"] for row in rows) - np.cumsum(removed, axis=1), removed, total(1),
        total(0, lambda row: row["failed"].bit_count() == 1), total(0, lambda row: row["good"]),
        total(0, lambda row: row["toxic"]), shapley[filters],
    ]
    return pa.table({
        "part": [rows[0]["part"]] * removed.size,
        "filter_order": np.repeat(ORDERS, len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
        **{name: values.ravel() for name, values in zip(COUNTS, counts)},
    })


def count_outcomes(judged: DataFrame) -> DataFrame:
    """For each part, order and step: the documents kept, removed, failing but removed earlier, and so on.

    ``judged`` has part, the mask failed, and the booleans good and toxic.
    """
    masks = judged.groupBy("part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    return masks.groupBy("part").applyInArrow(add_up, OUTCOMES)


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Judge all documents and count the outcomes; ``labels`` has doc_id, quality and toxic (0 or 1)."""
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    no = F.lit(False)
    return count_outcomes(judge(docs, part).join(marks, "doc_id", "left").select(
        "part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")
    ))
