"""Packing documents into training sequences by best-fit decreasing.

A document is its token ids followed by an end id.  What fills whole sequences is cut off first; the
remainders are placed longest first, each into the open sequence with the tightest room that still
holds it, found in a segment tree over remaining room.  Sequences that stay open are then closed by
cutting the contents of the emptiest ones into the gaps of the others.  What is left at the end of a
task is cut at powers of two, lengths that need no padding.

Every task packs the documents of its own input partition, a bounded pool at a time, so no text or
id is shuffled and a popular source needs no special care.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kirana.llm.byte_bpe import SPLIT_PATTERN
from kirana.llm.textarrays import slices

SEQUENCE_TOKENS = 1024
POOLED_TOKENS = 4_000_000
END_ID = 0


class Piece(NamedTuple):
    """A run of one document's ids: ``ids`` lies at ``start`` in a document of ``total`` ids."""
    doc: object
    start: int
    ids: np.ndarray
    total: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:size]), self._replace(start=self.start + size, ids=self.ids[size:])


class RoomTree:
    """Counts of open sequences by remaining room, with a search for the tightest one that is large enough."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.open = [0] * (2 * self.size)
        self.by_room: list[list[int]] = [[] for _ in range(most + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room >= ``needed``."""
        node = needed + self.size
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return self.by_room[room].pop(), room


def best_fit(pieces: list[Piece], most: int) -> list[list[Piece]]:
    """Sequences of at most ``most`` ids from pieces shorter than that, without cutting any."""
    sequences: list[list[Piece]] = []
    tree = RoomTree(most)
    for piece in sorted(pieces, key=lambda p: -len(p.ids)):
        found = tree.take(len(piece.ids))
        if found is None:
            found = len(sequences), most
            sequences.append([])
        at, room = found
        sequences[at].append(piece)
        if room > len(piece.ids):
            tree.add(at, room - len(piece.ids))
    return sequences


def close_gaps(sequences: list[list[Piece]], most: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences, and the pieces left over, which fill less than one."""
    used = [sum(len(p.ids) for p in sequence) for sequence in sequences]
    order = sorted(range(len(sequences)), key=lambda i: -used[i])
    full, low, spare = [], len(order) - 1, []
    for high, at in enumerate(order):
        if high > low:
            break
        sequence, room = sequences[at], most - used[at]
        while room:
            if not spare:
                if low <= high:
                    return full, sequence
                spare = sequences[order[low]]
                low -= 1
            piece = spare.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                spare.append(rest)
            sequence.append(piece)
            room -= len(piece.ids)
        full.append(sequence)
    return full, spare


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut less than a sequence into parts whose lengths are falling powers of two."""
    left, pieces = sum(len(p.ids) for p in pieces), pieces[::-1]
    while left:
        size = room = 1 << (left.bit_length() - 1)
        part = []
        while room:
            piece = pieces.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            part.append(piece)
            room -= len(piece.ids)
        yield part
        left -= size


def packed(documents: Iterator[tuple[object, np.ndarray]], most: int, pooled: int) -> Iterator[list[Piece]]:
    """Sequences of the documents' ids; at most about ``pooled`` ids are held at once."""
    pool: list[Piece] = []
    held = 0
    for doc, ids in documents:
        whole = len(ids) // most * most
        for start in range(0, whole, most):
            yield [Piece(doc, start, ids[start:start + most], len(ids))]
        if whole < len(ids):
            pool.append(Piece(doc, whole, ids[whole:].copy(), len(ids)))
            held += len(ids) - whole
        if held >= pooled:
            full, pool = close_gaps(best_fit(pool, most), most)
            held = sum(len(p.ids) for p in pool)
            yield from full
    full, pool = close_gaps(best_fit(pool, most), most)
    yield from full
    yield from powers_of_two(pool)


def token_encoder(ranks: dict[bytes, int]):
    """A function from a text to its ids as an array; strings of special tokens are ordinary text."""
    import tiktoken
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4")


def documents_of(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int],
                 end_id: int = END_ID) -> Iterator[tuple[object, np.ndarray]]:
    """(id, token ids with the end id) of each row; a null or empty text is the end id alone."""
    encode = token_encoder(ranks)
    for part in slices(batches, "text"):
        for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
            ids = encode(text) if text else np.zeros(0, np.uint32)
            yield doc, np.append(ids, np.uint32(end_id)).astype("<u4")


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], sequence_tokens: int = SEQUENCE_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text",
                   pooled_tokens: int = POOLED_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, and its ids.

    ``token_ids`` holds 32-bit little-endian ids.  Offsets in a sequence run from 0 without gaps; a
    sequence number names its task, so numbers are unique but not consecutive.  Repeated rows are
    packed once each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        size = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), out)],
                                              schema=out)

        for sequence in packed(documents_of(batches, shared.value), sequence_tokens, pooled_tokens):
            offset = 0
            for piece in sequence:
                length = len(piece.ids)
                rows.append((piece.doc, piece.start, length, piece.ids.tobytes(), piece.total, number, offset))
                offset += length
            number += 1
            size += offset
            if size > 500_000:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    read = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = read.schema["id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    out = pa.schema([("id", to_arrow_type(kind)), ("start", pa.int64()), ("length", pa.int64()),
                     ("token_ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                     ("offset", pa.int64())])
    ddl = (f"id {kind.simpleString()}, start long, length long, token_ids binary, doc_tokens long, "
           "sequence_id long, offset long")
    return read.mapInArrow(run, ddl).withColumnRenamed("id", id_column)
