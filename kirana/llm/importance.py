"""A sample of documents whose words resemble a target text collection: importance resampling.

Every run of one to three words falls into one of a fixed number of buckets.  A bucket's gain is the
logarithm of how much likelier it is in the target than in the corpus; a document's weight is the sum of
its gains, read from an array.  Random noise drawn from the document's id turns the weights into scores whose
highest values are a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from kirana.llm.grouping import stored
from kirana.llm.textarrays import slices
from kirana.operators.positions import global_index

BUCKETS = 10_000
PIVOTS = 31
_PART_BYTES = 1 << 20
# A-Z become small letters, other ASCII characters than letters and digits become blanks.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists taken from about ``_PART_BYTES`` each."""
    folded, start = text.translate(_FOLD), 0
    while start < len(folded):
        stop = folded.find(b" ", start + _PART_BYTES)
        stop = len(folded) if stop < 0 else stop
        yield folded[start:stop].split(b" ")
        start = stop


def text_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """For each part of a text, its number of words and the bucket of every run of one to three words that ends in it."""
    one, two = [], []  # checksums of the last word and of the last two words, once there are so many
    for part in _word_parts(text):
        words = [word for word in part if word]
        if words:
            spaced = [b" " + word for word in words]
            singles = list(map(crc32, words))
            first = 0 if one else 1
            pairs = list(map(crc32, spaced[first:], one + singles))
            triples = list(map(crc32, spaced[0 if two else first + 1:], two + pairs))
            one, two = singles[-1:], pairs[-1:]
            yield len(words), np.array(singles + pairs + triples, np.int64) % buckets


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                for _, found in text_buckets(text or b"", buckets):
                    counts += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    rows = texts.select(texts[text_column].alias("text")).mapInArrow(run, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the logarithm of each bucket's smoothed share in the target over that in the corpus, rounded down."""
    corpus_size, target_size = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_size / ((s + 1.0) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, number of words, number of word runs and weight of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                parts = [(words, len(found), int(gains[found].sum())) for words, found in text_buckets(text or b"", len(gains))]
                rows.append([sum(part) for part in zip(*parts)] or [0, 0, 0])
            numbers = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers.T.copy())],
                                             ["id", "n_words", "n_features", "weight"])

    narrow = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    schema = StructType([narrow.schema["id"], *[StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]])
    return narrow.mapInArrow(run, schema)


def with_noise(weighed: DataFrame, seed: int) -> DataFrame:
    """``weighed`` with ``score``: the weight plus Gumbel noise drawn from the seed and the id."""
    draw = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("id").cast("string"), F.lit("null"))),
                                     256), 1, 8), 16, 10).cast("double")
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0))))


def _literal(value, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return F.struct(*[_literal(part, field.dataType).alias(field.name) for part, field in zip(value, kind)])
    return F.lit(value).cast(kind)


def kth_key(rows: DataFrame, k: int, pivots: int = PIVOTS):
    """The ``k``-th smallest value (from 1) of the column ``key``: a distributed quickselect.

    Each round draws random pivots among the keys still in question and counts exactly how many keys lie below,
    on and above each.  The counts tell on which pivot the k-th key lies, or between which two.  ``rows`` must
    hold at least ``k`` rows; it is read twice in each of about log(rows) / log(pivots) rounds.
    """
    kind = rows.schema["key"].dataType
    inside, low, high, turn = F.lit(True), None, None, 0
    while True:
        turn += 1
        drawn = [row["key"] for row in rows.where(inside).select("key").orderBy(F.xxhash64("key", F.lit(turn)), "key")
                 .limit(pivots).distinct().orderBy("key").collect()]
        keys = [_literal(pivot, kind) for pivot in drawn]
        counts = rows.agg(*[F.count_if(F.col("key") < key) for key in keys],
                          *[F.count_if(F.col("key") == key) for key in keys]).first()
        for pivot, key, below, equal in zip(drawn, keys, counts, counts[len(keys):]):
            if below < k <= below + equal:
                return pivot
            if below >= k:
                high = key
                break
            low = key
        inside = (F.col("key") > low if low is not None else F.lit(True)) & (
            F.col("key") < high if high is not None else F.lit(True))


def draw_sample(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, ... for the drawn rows from the highest score on, null for the others.

    Drawn are ``percent`` of 100 of the rows with ``least_words`` words or more, rounded down; equal scores go to
    the smaller id, null ids first.  Of repeated rows at the end of the sample as many are drawn as are due.  Only
    drawn rows are sorted.
    """
    key = F.when(F.col("n_words") >= least_words, F.struct((-F.col("score")).alias("order"), F.col("id")))
    rows = stored(scored.withColumn("key", key), "importance-scores")
    eligible = rows.where("key is not null")
    wanted = percent * eligible.count() // 100
    if not wanted:
        return rows.drop("key").withColumn("rank", F.lit(None).cast("long"))
    due = F.col("key") <= _literal(kth_key(eligible, wanted), rows.schema["key"].dataType)
    ranked = global_index(eligible.where(due).withColumn("order", F.col("key.order")), "order", "place", then_by=["id"])
    rank = F.when(F.col("place") < wanted, F.col("place") + 1).alias("rank")
    others = rows.where(~F.coalesce(due, F.lit(False)))
    return ranked.select(*scored.columns, rank).union(others.select(*scored.columns, F.lit(None).cast("long")))
