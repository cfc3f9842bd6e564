"""Language identification by prediction by partial matching.

For every language a tree of byte contexts is learned from sample texts.  A context keeps how often
each byte followed it; a byte never seen there costs an escape and is then predicted from the next
shorter context, down to a uniform choice among all bytes.  After learning, the statistics are
frozen, so the exact code length of a text under every tree is a sum of fixed costs, and the
language with the shortest code is the prediction.

With frozen statistics a tree is an automaton: the state is the longest known context of what has
been read, and it depends on the last ``ORDER`` bytes only.  Texts are therefore scored in many
segments side by side, each started ``ORDER`` bytes early, with the same result as from one end to
the other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from kirana.llm.samples import label_sample
from kirana.llm.textarrays import slices, text_buffers

ORDER = 4
CONTEXTS_PER_LANGUAGE = 6_000
TEXTS_PER_LANGUAGE = 300
SEGMENT = 512
UNDETERMINED = "und"


class ContextTrees(NamedTuple):
    """Frozen trees of all languages in common tables; ``symbols`` maps bytes to table columns."""
    languages: list[str]
    roots: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray
    following: np.ndarray


def _tree(texts: list[bytes], symbols: np.ndarray, width: int, contexts: int, first_state: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits per (context, symbol) and the context that follows, for one language."""
    seen: dict[bytes, Counter] = {}
    for order in range(ORDER + 1):
        grams = Counter()
        for text in texts:
            grams.update([text[i:i + order + 1] for i in range(len(text) - order)])
        for gram, count in grams.items():
            seen.setdefault(gram[:-1], Counter())[gram[-1]] = count
    seen.setdefault(b"", Counter())
    # The most frequent contexts; a context's suffix is at least as frequent, so none lacks its suffix.
    kept = sorted(seen, key=lambda c: (-sum(seen[c].values()) if c else -np.inf, len(c), c))[:contexts]
    kept = sorted(kept, key=lambda c: (len(c), c))
    state = {context: i for i, context in enumerate(kept)}
    costs, following = np.zeros((len(kept), width), np.float32), np.zeros((len(kept), width), np.int32)
    for i, context in enumerate(kept):
        counts = seen[context]
        total, kinds = sum(counts.values()), len(counts)
        shorter = context[1:]
        while context and shorter not in state:
            shorter = shorter[1:]
        costs[i] = (costs[state[shorter]] if context else 8.0) + (np.log2((total + kinds) / kinds) if kinds else 0)
        following[i] = following[state[shorter]] if context else 0
        for byte, count in counts.items():
            costs[i, symbols[byte]] = np.log2((total + kinds) / count)
            longer = state.get((context + bytes([byte]))[-ORDER:])
            if longer is not None:
                following[i, symbols[byte]] = longer
    return costs, following + first_state


def learn(texts: dict[str, list[str]], contexts: int = CONTEXTS_PER_LANGUAGE) -> ContextTrees:
    """Context trees from sample texts by language; letter case is ignored."""
    languages = sorted(texts)
    if not languages:
        return ContextTrees([], np.zeros(0, np.int32), np.zeros(256, np.int32), np.zeros((0, 1)), np.zeros((0, 1), np.int32))
    raw = {language: [text.lower().encode() for text in texts[language]] for language in languages}
    used = sorted(set().union(*(set(text) for part in raw.values() for text in part)))
    symbols = np.full(256, len(used), np.int32)  # the last column stands for every byte never seen
    symbols[used] = np.arange(len(used))
    costs, following, roots, states = [], [], [], 0
    for language in languages:
        bits, after = _tree(raw[language], symbols, len(used) + 1, contexts, states)
        costs.append(bits)
        following.append(after)
        roots.append(states)
        states += len(bits)
    return ContextTrees(languages, np.array(roots, np.int32), symbols, np.concatenate(costs), np.concatenate(following))


def code_lengths(trees: ContextTrees, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of every text ``data[offsets[i]:offsets[i + 1]]`` under every language's tree."""
    sizes = np.diff(offsets)
    parts = -(-sizes // SEGMENT)
    text = np.repeat(np.arange(len(sizes)), parts)
    inside = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT
    length = np.minimum(SEGMENT, sizes[text] - inside)
    order = np.argsort(-length, kind="stable")
    text, inside, length = text[order], inside[order], length[order]
    start, width = offsets[text] + inside, trees.costs.shape[1]
    columns, costs, following = trees.symbols[data], trees.costs.ravel(), trees.following.ravel()
    state = np.repeat(trees.roots[:, None], len(text), axis=1)
    bits = np.zeros(state.shape)
    later = np.flatnonzero(inside)
    for step in range(-ORDER, 0):
        state[:, later] = following[state[:, later] * width + columns[start[later] + step]]
    for step in range(int(length[0]) if len(length) else 0):
        active = int(np.searchsorted(-length, -step))
        at = state[:, :active] * width + columns[start[:active] + step]
        bits[:, :active] += costs[at]
        state[:, :active] = following[at]
    return np.array([np.bincount(text, row, len(sizes)) for row in bits]).reshape(len(trees.languages), len(sizes)).T


def learn_from(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
               texts_per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees:
    """Trees learned from whole texts of up to ``texts_per_language`` rows of each language."""
    chosen = label_sample(docs, id_column, language_column, texts_per_language)
    read = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    texts: dict[str, list[str]] = {}
    for row in read.join(F.broadcast(chosen), "id").where("text is not null").orderBy("label", "id").collect():
        texts.setdefault(row["label"], []).append(row["text"])
    return learn(texts)


def identify(docs: DataFrame, trees: ContextTrees, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the prediction's share of the likelihood of all languages.

    Null texts, texts without a letter, and every text if no language was learned are ``und`` with
    score 0.  Equal code lengths go to the language first in the alphabet.  Columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kept = docs.drop("lang_pred", "lang_score")
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        letter = regex.compile(r"\p{L}").search
        trees = shared.value
        for part in slices(batches, text_column, 1 << 20):
            texts = part.column(text_column).to_pylist()
            known = np.array([bool(text and letter(text)) for text in texts], bool) & bool(trees.languages)
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            if known.any():
                lower = pa.array([text.lower() if ok else "" for text, ok in zip(texts, known)], pa.large_string())
                bits = code_lengths(trees, *text_buffers(lower))
                best = bits.argmin(axis=1)
                score = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
            names = [trees.languages[i] if ok else UNDETERMINED for i, ok in zip(best, known)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(score * known)], schema.names)

    return kept.mapInArrow(run, schema)
