"""How filters of a corpus act together: what each removes, and what others would have removed anyway.

Words are encoded by one dictionary of the whole corpus, and documents become
rows of a sparse document-term matrix.  Its row sums are the numbers of words
and its nonzero cells the distinct words.  The five filters:

- ``A``: fewer than 50 words
- ``B``: fewer than 65 % of the words are distinct
- ``C``: more than 5 % of the characters are the capitals A to Z
- ``D``: one of the symbols ``#$%&*|``
- ``E``: the text of a document with a smaller id

Each document has one of 32 combinations of failed filters, so any order of
the filters can be judged from 32 counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.llm.count_matrix import SHARD_FILES, row_sums, shard_row, shard_type, slices
from lakeledger.operators.graph import join_hot
from lakeledger.sources.lakehouse import settle

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"


def word_shards(docs: DataFrame, text: str = "text") -> DataFrame:
    """Shards of word counts (see ``count_matrix``); all columns but the text are kept in ``docs``.

    Words are separated by ASCII white space and differ by case.  Null and empty texts are rows without cells.
    """
    known = T.StructType([field for field in docs.schema if field.name != text])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch, texts in slices(batches, text):
            place: dict[bytes, int] = defaultdict(count().__next__)
            columns = [np.fromiter(map(place.__getitem__, t.split()), np.int64) for t in texts]
            row = np.repeat(np.arange(len(texts)), [len(c) for c in columns])
            facts = pa.StructArray.from_arrays([batch.column(name) for name in known.names], known.names)
            yield shard_row(number, facts, row, np.concatenate(columns), pa.array(list(place), pa.binary()))

    return docs.mapInArrow(count_words, shard_type(known, T.BinaryType()))


def word_hash(word: Column) -> Column:
    """A hash of a word that isn't negative."""
    return F.xxhash64(word).bitwiseAND((1 << 63) - 1)


def document_terms(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The document-term matrix, and the dictionary ``term, term_id`` of all words of the corpus.

    The matrix has shards whose ``columns`` are positions in ``term_ids``.  A
    word's number is its hash, so no shard has to look its words up.  Words
    that share a hash, of which a corpus of a billion different words has none
    or two, have negative numbers of their own.
    """
    shards = settle(word_shards(docs, text), "word-counts", **SHARD_FILES)
    words = settle(shards.select(F.explode("terms").alias("term")).distinct(), "dictionary")
    hashed = words.select("term", word_hash(F.col("term")).alias("hash"))
    shared = [r["hash"] for r in hashed.groupBy("hash").count().filter("count > 1").collect()]
    clashing = hashed.filter(F.col("hash").isin(shared)).orderBy("term").collect() if shared else []

    def number(word: Column) -> Column:
        found = word_hash(word)
        for i, clash in enumerate(clashing):
            found = F.when(word == F.lit(bytes(clash["term"])), -1 - i).otherwise(found)
        return found

    matrix = shards.select("shard", "docs", "starts", "columns", "counts", F.transform("terms", number).alias("term_ids"))
    return matrix, words.select("term", number(F.col("term")).alias("term_id"))


def _word_numbers(starts: str, counts: str) -> Column:
    """Words and distinct words of each document of a shard."""

    @F.pandas_udf("array<struct<n_words:bigint,n_distinct:bigint>>")
    def numbers(starts: pd.Series, counts: pd.Series) -> pd.Series:
        found = [zip(row_sums(s, c).tolist(), np.diff(s).tolist()) for s, c in zip(starts, counts)]
        return pd.Series([[{"n_words": n, "n_distinct": d} for n, d in rows] for rows in found], dtype=object)

    return numbers(starts, counts)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, A, B, C, D, E``: the document's source and which filters it fails.

    A null text counts as empty and a null source as the empty string.  Rows
    without an id, and rows with the same id, don't repeat each other.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    known = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        (100 * capitals > MAX_CAPITALS_PERCENT * F.length(text)).alias("C"),
        text.rlike(SYMBOLS).alias("D"),
        F.sha2(text, 256).alias("digest"),
        text.alias("text"),
    )
    matrix, _ = document_terms(known)
    rows = matrix.select(F.explode(F.arrays_zip("docs", _word_numbers("starts", "counts").alias("numbers"))).alias("r"))
    rows = rows.select("r.docs.*", "r.numbers.*")
    texts = matrix.select(F.inline("docs")).groupBy("digest")
    repeated = texts.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    repeated = settle(repeated.select("digest", "first"), "repeated-texts")
    return rows.join(repeated, "digest", "left").select(
        "doc_id",
        "part",
        (F.col("n_words") < MIN_WORDS).alias("A"),
        (100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words")).alias("B"),
        "C",
        "D",
        F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)).alias("E"),
    )


def _left_by(filters: Column, weight: Column) -> Column:
    """Documents that pass every filter of a set, for each of the 32 sets as bits."""
    return F.array(*(F.sum(F.when(filters.bitwiseAND(s) == 0, weight).otherwise(0)) for s in range(2 ** len(FILTERS))))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, order of the filters and step: what the step keeps and removes.

    Columns: ``part, filter_order, step, kept, removed, redundant`` (fail here,
    removed before), ``unique_fails`` (fail this filter only), ``good_lost``
    and ``toxic_lost`` (removed here with that label) and ``shapley``, what the
    filter removes summed over all orders.  Without documents there are no
    rows.  Of a repeated label id the larger label counts; labels without an
    id and ids without a label add nothing.
    """
    known = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    bits = sum((F.col(name).cast("int") * 2**i for i, name in enumerate(FILTERS)), F.lit(0))
    judged = join_hot(failed_filters(docs).select("doc_id", "part", bits.alias("failed")), known, "doc_id", "left")
    combinations = judged.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")
    )
    failed = F.col("failed")
    parts = combinations.groupBy("part").agg(
        *(_left_by(failed, F.col(name)).alias(name) for name in ("n", "good", "toxic"))
    )
    n, every = F.col("n"), 2 ** len(FILTERS) - 1

    def over_all_orders(bit: int) -> Column:
        terms = []
        for before in range(every + 1):
            if not before & bit:
                size = before.bit_count()
                orders = factorial(size) * factorial(len(FILTERS) - 1 - size)
                terms.append((n[before] - n[before | bit]) * orders)
        return sum(terms, F.lit(0))

    steps = parts.select(
        "*",
        F.array(*(over_all_orders(2**i) for i in range(len(FILTERS)))).alias("shapley"),
        F.explode(F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))).alias("filter_order"),
    ).select("*", F.explode(F.array(*map(F.lit, range(1, len(FILTERS) + 1)))).alias("step"))
    places = [F.instr("filter_order", name) for name in FILTERS]
    before = sum((F.when(p < F.col("step"), 2**i).otherwise(0) for i, p in enumerate(places)), F.lit(0))
    own = sum((F.when(p == F.col("step"), i).otherwise(0) for i, p in enumerate(places)), F.lit(0))
    steps = steps.withColumns({"before": before, "own": own}).withColumn("bit", F.pow(F.lit(2), "own").cast("int"))
    after = F.col("before") + F.col("bit")
    removed = n[F.col("before")] - n[after]
    return steps.select(
        "part",
        "filter_order",
        "step",
        n[after].alias("kept"),
        removed.alias("removed"),
        (n[0] - n[F.col("bit")] - removed).alias("redundant"),
        (n[every - F.col("bit")] - n[every]).alias("unique_fails"),
        (F.col("good")[F.col("before")] - F.col("good")[after]).alias("good_lost"),
        (F.col("toxic")[F.col("before")] - F.col("toxic")[after]).alias("toxic_lost"),
        F.col("shapley")[F.col("own")].alias("shapley"),
    )
