"""Token sequences written to disk in training order.

Texts become ids, each text followed by an end id, cut into sequences of equal length.  A keyed
Feistel permutation gives every sequence a slot in the global training order: it is a bijection on a
power of four, and slots past the last sequence are permuted again until they fall inside.  Sequences
are then sorted by slot and written to shards of raw 16-bit little-endian ids.  All records have the
same length, so slot ``s`` lies in shard ``s // shard_sequences`` at a known byte, and a reader can
resume anywhere without an index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.grouping import stored
from kirana.llm.packing import END_ID, documents_of
from kirana.llm.textarrays import mix

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16_384
ROUNDS = 4
#: Closes every record: one more id 0, which the line separator of Spark's text writer supplies.
RECORD_END = "\0\0"
_READ_BACK = "slot long, shard long, place long, tokens binary"


def training_slots(ordinals: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each sequence: a permutation of ``range(total)`` that depends on ``key`` alone."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    slots = np.asarray(ordinals).astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for number in range(ROUNDS):
            salt = mix(np.array([key * ROUNDS + number + 1], np.uint64))
            left, right = right, left ^ (mix(right + salt) & mask)
        slots[outside] = (left << half) | right
        outside = slots >= total
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text",
                    sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """(task, place, tokens): the sequences of each input partition; its last one is filled up with ``end_id``."""
    if max(ranks.values()) >= 1 << 16:
        raise ValueError("ids of this vocabulary do not fit 16 bits")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place, held, size = TaskContext.get().partitionId(), 0, [], 0

        def cut(ids: np.ndarray) -> pa.RecordBatch:
            rows = ids.reshape(-1, sequence_tokens)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), task, np.int32)), pa.array(np.arange(place, place + len(rows))),
                 pa.array([row.tobytes() for row in rows], pa.binary())], ["task", "place", "tokens"])

        for _, ids in documents_of(batches, shared.value, end_id):
            held.append(ids.astype("<u2"))
            size += len(ids)
            if size >= 512 * sequence_tokens:
                ids = np.concatenate(held)
                whole = size // sequence_tokens * sequence_tokens
                yield cut(ids[:whole])
                place, held, size = place + whole // sequence_tokens, [ids[whole:]], size - whole
        if size:
            held.append(np.full(-size % sequence_tokens, end_id, "<u2"))
            yield cut(np.concatenate(held))

    return docs.select(F.lit(0).alias("id"), docs[text_column].alias("text")).mapInArrow(
        run, "task int, place long, tokens binary")


def write_training_order(docs: DataFrame, ranks: dict[bytes, int], folder: str, key: int = 0, text_column: str = "text",
                         sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> int:
    """Write all sequences of ``docs`` to the new ``folder``; returns how many there are.

    Null and empty texts add an end id only; an empty table writes no shard.
    """
    sequences = stored(token_sequences(docs, ranks, text_column, sequence_tokens), "token-sequences")
    counts = dict(sequences.groupBy("task").count().collect())  # one number per input partition
    first, total = {}, 0
    for task in sorted(counts):
        first[task], total = total, total + counts[task]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins = np.array([first[task] for task in batch.column("task").to_pylist()], np.int64)
            slots = training_slots(begins + batch.column("place").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots // shard_sequences), pa.array(slots), batch.column("tokens")],
                                             ["shard", "slot", "tokens"])

    (sequences.mapInArrow(place, "shard long, slot long, tokens binary")
     .repartitionByRange(max(1, -(-total // shard_sequences)), "shard").sortWithinPartitions("shard", "slot")
     .select("shard", F.col("tokens").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", RECORD_END).text(folder))
    return total


def read_training_order(spark: SparkSession, folder: str, first_slot: int = 0, sequence_tokens: int = SEQUENCE_TOKENS,
                        shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """(slot, shard, place, tokens) from ``first_slot`` on; shards before it are not opened.

    A folder that an empty table was written to gives no rows.
    """
    stride = 2 * sequence_tokens + len(RECORD_END)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                data = content.as_buffer()
                begin = max(0, first_slot - shard * shard_sequences)
                for start in range(begin, len(data) // stride, 1024):
                    places = np.arange(start, min(start + 1024, len(data) // stride))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard * shard_sequences + places), pa.array(np.full(len(places), shard)), pa.array(places),
                         pa.array([data[at * stride:(at + 1) * stride - 2].to_pybytes() for at in places.tolist()],
                                  pa.binary())], ["slot", "shard", "place", "tokens"])

    files = spark.read.format("binaryFile").load(folder)
    if "shard" not in files.columns:
        return spark.createDataFrame([], _READ_BACK)
    files = files.where(F.col("shard") >= first_slot // shard_sequences)
    return files.select(F.col("shard").cast("long"), "content").mapInArrow(
        run, _READ_BACK)
