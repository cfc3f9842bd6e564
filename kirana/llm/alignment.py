"""Two tokenizers' tokens of the same texts, aligned, and how often the corpus links each pair of tokens.

A byte-level BPE (A, by the tokenizers library) and a sentencepiece model (B) both read a blank followed by the
text.  Where tokens of both end at the same byte, the text is cut into groups of tokens that stand for the same
bytes; the two tokens that end there are linked.  Pairs linked often across a corpus tell which token of one
vocabulary stands for which of the other.

A blank between two words starts a new token in both models, so the words of a text are aligned one by one, and
each distinct word only once as long as it is remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from kirana.llm.grouping import stored
from kirana.llm.textarrays import Recent, slices

REMEMBERED_WORDS = 250_000
BLOCK_LINKS = 4_000_000
LEARNED_AT_ONCE = 10_000
_word_gap = re.compile(r"(?<=\S) (?=\S)")


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


def span_ends(starts: np.ndarray, stops: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, from the byte spans of the characters that it touches and its own size.

    A span's end is exact unless the next token starts before it or the span is empty: then several tokens hold the
    bytes of one character, and their sizes since the last exact end tell how far each reaches.
    """
    exact = np.append((starts[1:] >= stops[:-1]) & (stops[:-1] > starts[:-1]), True)
    written = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(exact, np.arange(len(exact)), -1))
    since = np.where(last >= 0, written - written[last], written)
    return np.where(last >= 0, stops[last], 0) + since


class TokenAligner:
    """Aligns the tokens of texts; holds both models and the alignments of words met before."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(tokenizer_json)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_level_alphabet()
        vocabulary = self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.first_bytes[number] = bytes(alphabet[c] for c in token) if set(token) <= alphabet.keys() else token.encode()
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                             for i, piece in enumerate(pieces)]
        # Cutting a text at its blanks needs a vocabulary without pieces that reach beyond one.
        self.by_words = not any(b" " in piece.lstrip(b" ") for piece in self.second_bytes)
        # Each id as text, followed by what stands behind it within a group and at the end of one.
        self.names = [f"{i}{mark}" for i in range(len(self.first_bytes)) for mark in ",|"] + [
            f"{i}{mark}" for i in range(len(self.second_bytes)) for mark in ",;"]
        self.known = Recent(REMEMBERED_WORDS)

    def _learn(self, words: list[str]) -> None:
        """Remember (tokens of A, tokens of B, groups, links) of a blank and each word; None if a model changes it."""
        text = " " + " ".join(words)
        data = text.encode()
        first = self.first.encode(text, add_special_tokens=False)
        second = self.second.encode(text[1:], return_type="offset_mapping")
        a, b = np.array(first.ids), np.array(second["ids"])
        decoded = [self.first_bytes[i] for i in first.ids], [self.second_bytes[i] for i in second["ids"]]
        if b"".join(decoded[0]) != data or b"".join(decoded[1]) != data:
            if len(words) == 1:
                self.known[words[0]] = None
            else:
                self._learn(words[:len(words) // 2])
                self._learn(words[len(words) // 2:])
            return
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        sizes = 1 + (code_points > 0x7F) + (code_points > 0x7FF) + (code_points > 0xFFFF)
        at = np.append(0, np.cumsum(sizes))  # the byte at which each character starts
        spans = np.array(first.offsets), np.array(second["offsets"]) + 1  # B does not count the blank before the text
        ends = [span_ends(at[span[:, 0]], at[span[:, 1]], np.fromiter(map(len, tokens), np.int64, len(tokens)))
                for span, tokens in zip(spans, decoded)]

        cuts, a_last, b_last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        a_marks, b_marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_marks[a_last] = b_marks[b_last] = 1
        # A group's tokens of A come before those of B, so each token moves behind the others' earlier groups.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, b_last + 1)[np.cumsum(a_marks) - a_marks]] = 2 * a + a_marks
        order[np.arange(len(b)) + (a_last + 1)[np.cumsum(b_marks) - b_marks]] = 2 * (b + len(self.first_bytes)) + b_marks
        names = [self.names[i] for i in order.tolist()]
        links = (a[a_last] << 16 | b[b_last]).astype("<u4").tobytes()

        stops = np.searchsorted(cuts, np.cumsum([len(word.encode()) + 1 for word in words])) + 1  # groups up to each word's end
        tokens = [np.diff(last[stops - 1] + 1, prepend=0).tolist() for last in (a_last, b_last)]
        start = link = 0
        for word, in_a, in_b, stop in zip(words, *tokens, stops.tolist()):
            self.known[word] = in_a, in_b, "".join(names[start:start + in_a + in_b]), links[4 * link:4 * stop]
            start, link = start + in_a + in_b, stop

    def align(self, texts: list[str]) -> list[tuple[int, int, str, bytes]]:
        """(tokens of A, tokens of B, groups, links) of a blank and each text; nothing if a model changes the text."""
        split = [(_word_gap.split(text) if self.by_words else [text]) if text else [] for text in texts]
        new = list(self.known.lacking(set().union(*split)))
        step = LEARNED_AT_ONCE if self.by_words else 1
        for start in range(0, len(new), step):
            self._learn(new[start:start + step])
        found = []
        for words in split:
            parts = [self.known[word] for word in words]
            if not parts or None in parts:
                found.append((0, 0, "", b""))
            else:
                a, b, groups, links = zip(*parts)
                found.append((sum(a), sum(b), "".join(groups)[:-1], b"".join(links)))
        return found


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> TokenAligner:
    return TokenAligner(tokenizer_json, piece_model)


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The aligned tokens of each text: id, ``n_a``, ``n_b``, ``groups``, ``links`` and ``block``.

    ``groups`` lists the token ids of each group, as in ``a1,a2|b1;a3|b2,b3``.  ``links`` holds an unsigned 32-bit
    integer for each link, 65,536 times A's id plus B's.  ``block`` names the run of texts, of about
    ``BLOCK_LINKS`` links, that a text belongs to.  Null and empty texts, and texts that one of the models changes,
    have no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, context = _aligner(tokenizer_json, piece_model), TaskContext.get()
        block, held = context.partitionId() << 32, 0
        for batch in slices(batches, "text"):
            a, b, groups, links = zip(*aligner.align(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(groups, pa.string()),
                 pa.array(links, pa.binary()), pa.array([block] * len(a), pa.int64())],
                ["id", "n_a", "n_b", "groups", "links", "block"])
            held += sum(map(len, links)) // 4
            if held >= BLOCK_LINKS:
                block, held = block + 1, 0

    narrow = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    schema = StructType([narrow.schema["id"], StructField("n_a", LongType()), StructField("n_b", LongType()),
                         StructField("groups", StringType()), StructField("links", BinaryType()), StructField("block", LongType())])
    return narrow.mapInArrow(run, schema)


def _block_pairs(aligned: DataFrame) -> DataFrame:
    """(block, pair, n): how often each pair is linked within a block, possibly in several rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(block: int, held: list[np.ndarray]) -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs.astype(np.int64)),
                                               pa.array(counts)], ["block", "pair", "n"])
        current, held, size = None, [], 0
        for batch in batches:
            for block, links in zip(batch.column(0).to_pylist(), batch.column(1)):
                if held and (block != current or size > BLOCK_LINKS):
                    yield counted(current, held)
                    held, size = [], 0
                current = block
                held.append(np.frombuffer(links.as_buffer(), "<u4"))
                size += len(held[-1])
        if held:
            yield counted(current, held)

    return aligned.select("block", "links").mapInArrow(run, "block long, pair long, n long")


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``links`` and ``block``, but with ``n_links``, ``n_best`` and ``count_sum``.

    A pair's count is how many links of all rows hold it.  ``n_best`` counts the links whose pair is the most
    frequent one of its token of B, ties included; ``count_sum`` adds up the counts of all links.  Counts reach the
    rows by block: each block asks once for every pair that it holds, however often it does.  ``aligned`` is read
    several times and must be stored.
    """
    pairs = stored(_block_pairs(aligned), "linked-pairs")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair") % 65536)
    counts = counts.join(counts.groupBy("b").agg(F.max("count").alias("highest")), "b")
    rated = pairs.select("block", "pair").distinct().join(
        counts.select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair")

    kept = [name for name in aligned.columns if name not in ("links", "block")]
    schema = StructType([*[aligned.schema[name] for name in kept],
                         *[StructField(name, LongType()) for name in ("n_links", "n_best", "count_sum")]])

    def look_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.take(pc.sort_indices(known["pair"]))
        pair, count, best = (known[name].to_numpy() for name in ("pair", "count", "best"))
        found = []
        for links in rows["links"]:
            place = np.searchsorted(pair, np.frombuffer(links.as_buffer(), "<u4"))
            found.append((len(place), int(best[place].sum()), int(count[place].sum())))
        return pa.table([*[rows[name] for name in kept], *[pa.array(c, pa.int64()) for c in zip(*found)]], schema.names)

    return aligned.groupBy("block").cogroup(rated.groupBy("block")).applyInArrow(look_up, schema)
