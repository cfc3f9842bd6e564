"""Quality rules learned as a decision list over text statistics.

``text_statistics`` measures every whole text.  ``learn_rules`` covers the rejected class of labelled
rows one rule at a time: a rule grows by the threshold condition that gains most information, is
pruned back on rows held apart, and stays if it is precise there.  ``verdict`` turns the ordered
rules into one Spark conditional expression, so they can be read, stored and changed by hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kirana.llm.samples import label_sample
from kirana.llm.textarrays import SLICE_BYTES, Words, slices, windows

BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct_words"]
SAMPLED_ROWS = 8_000
LEAST_PRECISION = 0.95
LEAST_COVERED = 10

#: What the rules may look at, each as an expression over the counts.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "words": "double(n_words)",
}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values >= self.threshold if self.above else values < self.threshold

    def expression(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.6g}"


Rule = list[Condition]


def _repeated(hashes: np.ndarray) -> int:
    """Words inside 5-word windows that occur at least twice."""
    found = windows(hashes)
    if not len(found):
        return 0
    _, which, counts = np.unique(found, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    edges = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + 5, minlength=len(hashes) + 1)
    return int((np.cumsum(edges)[:len(hashes)] > 0).sum())


def _duplicate_lines(text: str | None) -> int:
    lines = [line for line in text.split("\n") if line.strip(BLANKS)] if text and "\n" in text else []
    return len(lines) - len(set(lines))


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the counts in ``COUNTS`` of each whole text; null texts count as empty.

    Words are runs other than ASCII blanks; ``word_chars`` their code points; ``n_dup_lines`` lines
    with a word that equal an earlier line; ``n_repeat_words`` the words in 5-word windows found
    twice or more.  Columns of those names are replaced.
    """
    kept = docs.drop(*COUNTS)
    schema = StructType([*kept.schema, *[StructField(name, LongType()) for name in COUNTS]])
    symbols, capitals = np.zeros(256, bool), np.zeros(256, bool)
    symbols[list(SYMBOLS.encode())] = capitals[65:91] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column, SLICE_BYTES):
            words = Words(part.column(text_column))
            hashes, ends = words.hashes(), words.offsets

            def per_text(marks: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(marks)])[ends])

            within = [hashes[a:b] for a, b in zip(words.of[:-1], words.of[1:])]
            solid = np.zeros(len(words.data) + 1, np.int8)
            np.add.at(solid, words.starts, 1)
            np.add.at(solid, words.ends, -1)
            starts_char = (words.data & 0xC0) != 0x80
            columns = [np.diff(words.of), per_text((np.cumsum(solid)[:-1] > 0) & starts_char),
                       per_text(symbols[words.data]), [_duplicate_lines(t) for t in part.column(text_column).to_pylist()],
                       [_repeated(h) for h in within], per_text(capitals[words.data]), [len(np.unique(h)) for h in within]]
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(c, pa.int64()) for c in columns)], schema.names)

    return kept.mapInArrow(run, schema)


def _grown(rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    rule, covered = [], np.ones(len(rows), bool)
    while (covered & ~bad).any() and len(rule) < 4:
        p, n = (covered & bad).sum(), (covered & ~bad).sum()
        best = (1e-9, None)
        for feature in FEATURES:
            for threshold in np.unique(np.quantile(rows[feature][covered], np.linspace(0.01, 0.99, 99), method="nearest")):
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    found = covered & condition.holds(rows)
                    hits = (found & bad).sum()
                    if hits:
                        gain = hits * (np.log2(hits / found.sum()) - np.log2(p / (p + n)))
                        best = max(best, (gain, condition), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
        covered &= best[1].holds(rows)
    return rule


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(rows) for condition in rule])


def _precision(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> float:
    """Share of rejected rows among the covered ones, smoothed so that few rows count for little."""
    covered = _covers(rule, rows)
    return ((covered & bad).sum() + 0.1) / (covered.sum() + 0.2) if covered.any() else 0.0


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, least_precision: float = LEAST_PRECISION) -> list[Rule]:
    """Rules, in order, for the rows marked in ``bad``; none if the features do not tell them apart."""
    rules: list[Rule] = []
    apart = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), bool)
    while (left & bad & ~apart).sum() >= LEAST_COVERED:
        grow, prune = left & ~apart, left & apart
        rule = _grown(rows[grow], bad[grow])
        if not rule:
            break
        rule = max((rule[:size] for size in range(1, len(rule) + 1)),
                   key=lambda r: _precision(r, rows[prune], bad[prune]))
        if _precision(rule, rows[prune], bad[prune]) < least_precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, rows)
    return rules


def learn_from(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               label_column: str = "quality", sampled_rows: int = SAMPLED_ROWS) -> list[Rule]:
    """Rules against the documents labelled 0, from up to ``sampled_rows`` rows of each label."""
    chosen = label_sample(labels, id_column, label_column, sampled_rows)
    read = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).join(F.broadcast(chosen), "id")
    rows = (text_statistics(read).select("id", "label", *(F.expr(e).alias(n) for n, e in FEATURES.items()))
            .toPandas().sort_values("id", ignore_index=True))
    return learn_rules(rows, (rows["label"] == 0).to_numpy())


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a row with these counts, from 1; null if none does."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        every = rule[0].expression()
        for condition in rule[1:]:
            every = every & condition.expression()
        chosen = F.when(every, F.lit(number)).otherwise(chosen)
    return chosen
