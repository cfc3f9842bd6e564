"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one valid encoding, so it has exactly one last token.  A
token may follow another exactly when merging the bytes of both by rank gives these two tokens
again, and a sequence is the encoding of its bytes exactly when each neighbouring pair passes that
test.  ``PrefixTokens`` stores the last token of every prefix: appending bytes extends the table,
and an edit recomputes it only until it agrees with the old table again.

A text is first split by the tokenizer's pattern and each match is encoded by itself.  Null texts
count as empty and have no tokens; special tokens are never recognised.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from kirana.llm.textarrays import Recent, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 600_000
REMEMBERED_PIECES = 200_000
REMEMBERED_PAIRS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Token ids by bytes, and which token may follow which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            lengths.setdefault(token[-3:], set()).add(len(token))
        # By the last three bytes of a prefix: the lengths that its last token may have.
        self.lengths = {tail: sorted(set().union(*(lengths.get(tail[i:], ()) for i in range(len(tail)))), reverse=True)
                        for tail in lengths}
        self._whole: dict[int, bool] = {}
        self.pairs: dict[int, bool] = {}  # by both ids in one integer, which takes half the room of a tuple

    def merged(self, data: bytes) -> list[int]:
        """Merge neighbours of the lowest rank until none can be merged: the definition of BPE."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def stands(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this token."""
        known = self._whole.get(token)
        if known is None:
            known = self._whole[token] = self.merged(self.tokens[token]) == [token]
        return known

    def follows(self, before: int, token: int) -> bool:
        known = self.pairs.get(before << 32 | token)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            known = self.pairs[before << 32 | token] = self.merged(self.tokens[before] + self.tokens[token]) == [before, token]
        return known


class PrefixTokens:
    """The last token of every prefix of ``data``, kept up to date through appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _last_token(self, end: int) -> int:
        data, last = self.data, self.last
        ranks, lengths, pairs = self.vocabulary.ranks, self.vocabulary.lengths, self.vocabulary.pairs
        tail = data[end - 3 if end > 3 else 0:end]
        while tail not in lengths:
            tail = tail[1:]
        for length in lengths[tail]:
            start = end - length
            if start < 0:
                continue
            token = ranks.get(data[start:end])
            if token is not None:
                if not start:
                    if self.vocabulary.stands(token):
                        return token
                    continue
                known = pairs.get(last[start] << 32 | token)
                if known or known is None and self.vocabulary.follows(last[start], token):
                    return token
        raise ValueError("the vocabulary lacks a token for a single byte")

    def append(self, more: bytes) -> None:
        begin = len(self.data)
        self.data += more
        for end in range(begin + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def change_to(self, data: bytes) -> None:
        """Turn into the table of ``data``, keeping what holds for the prefix that both share."""
        common, most = 0, min(len(data), len(self.data))
        while common < most and data[common] == self.data[common]:
            common += 1
        self.data = data[:common]
        del self.last[common + 1:]
        self.append(data[common:])

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:stop]``; returns how many prefixes were worked out anew.

        Past the edit, a prefix's last token depends only on the bytes and last tokens within the
        longest token's length; once that many agree with the old table, the rest is unchanged.
        """
        old, shift = self.last, start + len(new) - stop
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, alike = old[:start + 1], 0
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))
            settled = end > start + len(new) and self.last[end] == old[end - shift]
            alike = alike + 1 if settled else 0
            if alike >= self.vocabulary.longest:
                self.last += old[end - shift + 1:]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return found[::-1]


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering the ids of words seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        self.vocabulary = Vocabulary(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.uneven = regex.compile(r"\s\s|\A\s|\s\Z").search
        self.words, self.pieces = Recent(REMEMBERED_WORDS), Recent(REMEMBERED_PIECES)

    def _pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of matches of the pattern; in sorted order most new ones extend a prefix already worked out."""
        table = PrefixTokens(self.vocabulary)
        for data, piece in sorted((piece.encode(), piece) for piece in self.pieces.lacking(pieces)):
            table.change_to(data)
            self.pieces[piece] = np.array(table.tokens(), "<u4").tobytes()
        return self.pieces

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.

        Where no two blanks meet, the pattern splits before every space whatever stands around it,
        so such a text is the sum of its words, each with the space before it.
        """
        apart = [self.split(text) if self.uneven(text) else None for text in texts]
        words = [text.split(" ") if pieces is None else [] for text, pieces in zip(texts, apart)]
        unknown = list(self.words.lacking(set().union(*(w[1:] for w in words))))
        matches = self.split(" " + " ".join(unknown)) if unknown else []
        begins = [at for at, piece in enumerate(matches) if piece[0] == " "]
        new = {word: matches[a:b] for word, a, b in zip(unknown, begins, [*begins[1:], len(matches)])}
        starts = [self.split(w[0]) if w else pieces for w, pieces in zip(words, apart)]
        ids = self._pieces(set().union(*new.values(), *starts))
        self.words.update((word, b"".join([ids[piece] for piece in pieces])) for word, pieces in new.items())
        known = self.words.__getitem__
        return [b"".join([*[ids[piece] for piece in start], *map(known, w[1:])]) for start, w in zip(starts, words)]


_encoders: dict[int, TextEncoder] = {}


def _encoder(shared: Broadcast) -> TextEncoder:
    """The encoder of a broadcast vocabulary, kept for the later tasks of the same worker process."""
    if id(shared.value) not in _encoders:
        _encoders.clear()
        _encoders[id(shared.value)] = TextEncoder(shared.value)
    return _encoders[id(shared.value)]


def _decoded(ids: list[bytes | None], tokens: dict[int, bytes]) -> pa.Array:
    return pa.array([None if row is None else b"".join(map(tokens.__getitem__, np.frombuffer(row, "<u4").tolist()))
                     for row in ids], pa.binary())


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
                 decode: bool = False) -> DataFrame:
    """Per row of ``docs``: its id and ``token_ids``, the ids of its whole text as 32-bit little-endian integers.

    With ``decode``, the ids are decoded again in the same worker and ``text_bytes`` holds what they stand for.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for part in slices(batches, "text"):
            ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
            found = [pa.array(ids, pa.binary()), *([_decoded(ids, encoder.vocabulary.tokens)] if decode else [])]
            yield pa.RecordBatch.from_arrays([part.column("id"), *found], schema.names)

    read = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    schema = StructType([read.schema["id"], *[StructField(name, BinaryType())
                                              for name in ("token_ids", *(["text_bytes"] if decode else []))]])
    return read.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids") -> DataFrame:
    """``encoded`` with ``text_bytes``, the bytes that the ids stand for (null ids: null)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    encoded = encoded.drop("text_bytes")
    schema = StructType([*encoded.schema, StructField("text_bytes", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, _decoded(part.column(ids_column).to_pylist(), tokens)], schema.names)

    return encoded.mapInArrow(run, schema)
