"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded by how its kinds of characters follow one
another and how varied its words are; a gated attention layer, learned from document labels alone,
weighs the passages, and the weighted sum of their representations gives the document's score.  So a
junk passage can decide about a long document, and the weights tell which passage did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from kirana.llm.samples import label_sample
from kirana.llm.textarrays import Words, mix, slices

PASSAGE_WORDS = 64
DOCUMENTS_PER_LABEL = 1_500
HIDDEN = 24
STEPS = 300

#: Kinds of characters; any other ASCII character and every byte of a longer one is a kind too.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "'\"-()",
         "#*$%&", "|<>_=/\\{}[]~^@+"]
_kind = np.full(256, len(KINDS), np.int64)
_kind[128:] = len(KINDS) + 1
for _number, _characters in enumerate(KINDS):
    _kind[list(_characters.encode())] = _number
N_KINDS = len(KINDS) + 2
WIDTH = N_KINDS * N_KINDS + 3


def encode_passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages and the text each belongs to; a text without words is one empty passage."""
    words = Words(column)
    counts = np.diff(words.of)
    parts = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.cumsum(parts) - parts
    text = np.repeat(np.arange(len(counts)), parts)
    features = np.zeros((len(text), WIDTH), np.float32)
    if not len(words.starts):
        return features, text
    of_word = np.repeat(first, counts) + (np.arange(len(words.starts)) - np.repeat(words.of[:-1], counts)) // PASSAGE_WORDS
    opens = np.flatnonzero(np.diff(of_word, prepend=-1))
    starts = words.starts[opens]
    nexts = np.append(starts[1:], len(words.data))
    stops = np.minimum(nexts, words.offsets[text[of_word[opens]] + 1])  # blanks before the next text are not this one's
    of_byte = np.repeat(np.stack([of_word[opens], np.full(len(opens), len(text))], 1).ravel(),
                        np.stack([stops - starts, nexts - stops], 1).ravel())
    kinds = _kind[words.data[starts[0]:]]
    pairs = of_byte[1:] * (N_KINDS * N_KINDS) + kinds[:-1] * N_KINDS + kinds[1:]
    table = np.bincount(pairs[of_byte[1:] == of_byte[:-1]], minlength=(len(text) + 1) * N_KINDS * N_KINDS)
    table = table.reshape(len(text) + 1, -1)[:-1].astype(np.float32)
    features[:, :-3] = np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1))
    size = np.bincount(of_word, minlength=len(text))
    marks = mix(words.hashes(True) ^ mix(of_word.astype(np.uint64) + np.uint64(1)))
    _, at = np.unique(marks, return_index=True)
    distinct = np.bincount(of_word[at], minlength=len(text))
    length = np.bincount(of_word, words.ends - words.starts, len(text))
    features[:, -3] = distinct / np.maximum(size, 1)
    features[:, -2] = np.log1p(size) / np.log1p(PASSAGE_WORDS)
    features[:, -1] = np.log1p(length / np.maximum(size, 1)) / 3
    return features, text


class AttentionModel:
    """Gated attention over passages; ``fit`` minimises the documents' log loss with Adam."""

    def __init__(self, hidden: int = HIDDEN, seed: int = 5):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (WIDTH, hidden), "encode_bias": (hidden,), "value": (hidden, hidden),
                  "gate": (hidden, hidden), "attend": (hidden,), "score": (hidden,), "score_bias": (1,)}
        self.weights = {name: draw.normal(0, shape[0] ** -0.5, shape) * (not name.endswith("bias"))
                        for name, shape in shapes.items()}
        self.mean, self.scale = np.zeros(WIDTH), np.ones(WIDTH)

    def _forward(self, passages: np.ndarray, starts: np.ndarray) -> tuple:
        w = self.weights
        hidden = np.tanh(passages @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(hidden @ w["value"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
        weight = value * gate @ w["attend"]
        sizes = np.diff(np.append(starts, len(passages)))
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        document = np.add.reduceat(weight[:, None] * hidden, starts)
        chance = 1 / (1 + np.exp(-np.clip(document @ w["score"] + w["score_bias"], -30, 30)))
        return hidden, value, gate, weight, sizes, document, chance

    def _slopes(self, passages: np.ndarray, starts: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        hidden, value, gate, weight, sizes, document, chance = self._forward(passages, starts)
        error = (chance - good) / len(good)
        to_document = np.repeat(error, sizes)[:, None] * w["score"]
        use = (to_document * hidden).sum(axis=1)
        to_weight = weight * (use - np.repeat(np.add.reduceat(weight * use, starts), sizes))
        to_value = to_weight[:, None] * w["attend"] * gate * (1 - value ** 2)
        to_gate = to_weight[:, None] * w["attend"] * value * gate * (1 - gate)
        to_hidden = weight[:, None] * to_document + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_hidden *= 1 - hidden ** 2
        return {"encode": passages.T @ to_hidden, "encode_bias": to_hidden.sum(axis=0), "value": hidden.T @ to_value,
                "gate": hidden.T @ to_gate, "attend": to_weight @ (value * gate), "score": error @ document,
                "score_bias": error.sum(keepdims=True)}

    def fit(self, passages: np.ndarray, starts: np.ndarray, good: np.ndarray, steps: int = STEPS) -> AttentionModel:
        """``starts`` are the first passages of the documents, ``good`` their labels."""
        self.mean, self.scale = passages.mean(axis=0), passages.std(axis=0) + 0.01
        passages = (passages - self.mean) / self.scale
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            for name, slope in self._slopes(passages, starts, good).items():
                slope = slope + 1e-4 * self.weights[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope ** 2
                change = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[name] = self.weights[name] - 0.01 * change
        return self

    def predict(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._forward((passages - self.mean) / self.scale, starts)[-1]


def learn_from(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               label_column: str = "quality", documents_per_label: int = DOCUMENTS_PER_LABEL) -> AttentionModel:
    """A model of the labels (1: good), from the whole texts of up to ``documents_per_label`` rows of each.

    The driver receives only the passages' features.  Without a labelled text the model is untrained.
    """
    chosen = label_sample(labels, id_column, label_column, documents_per_label)
    read = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).join(F.broadcast(chosen), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            features, text = encode_passages(part.column("text"))
            bags = [features[text == i].tobytes() for i in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays([part.column("id").cast(pa.string()), part.column("label").cast(pa.float64()),
                                              pa.array(bags, pa.binary())], ["id", "label", "features"])

    rows = sorted(read.select("id", "text", "label").mapInArrow(run, "id string, label double, features binary").collect())
    if not rows:
        return AttentionModel()
    bags = [np.frombuffer(row["features"], np.float32).reshape(-1, WIDTH) for row in rows]
    starts = np.cumsum([0, *map(len, bags[:-1])])
    return AttentionModel().fit(np.concatenate(bags).astype(float), starts, np.array([row["label"] for row in rows]))


def score_quality(docs: DataFrame, model: AttentionModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1, higher for texts more likely to be good.

    Null and empty texts are scored as one empty passage.  A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("quality_score")
    schema = StructType([*kept.schema, StructField("quality_score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            features, text = encode_passages(part.column(text_column))
            # Rounded, as sums over a batch differ in their last digits with its size.
            scores = np.round(shared.value.predict(features, np.flatnonzero(np.diff(text, prepend=-1))), 9)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], schema.names)

    return kept.mapInArrow(run, schema)
