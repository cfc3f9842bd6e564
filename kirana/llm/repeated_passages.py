"""Passages of 50 words or more that repeat, exactly or nearly, in another document.

A text is read as its sequence of 5-word shingles.  For one hash function, all stretches of at least
``passage`` shingles that share their smallest hash form a compact window: the place of the minimum
and how far a stretch around it may reach.  The Cartesian tree of the hashes lists these windows,
about ``2 n / passage`` of them.  Texts that share a passage share the windows' smallest hashes, so
windows are brought together by that value and compared with the first and the previous document
there, never with all.  These differ from hash to hash, so a pair of documents may meet under one
function only and that is enough by default; the overlapping intervals of all functions are joined,
fetched and compared shingle by shingle.

Different passages may share a sentence and with it their smallest hash, so that a copy meets only
the others.  Where more than two windows met, every stretch of passage length is therefore also
looked up by its whole content and tied to the first document that holds it: no exact repeat is lost.
Near copies that met others only are found by their rare shingles: two stretches of passage length that
resemble each other share one of the few rarest shingles of both, in any common order.  Stretches
outside all passages found so far are compared with every document that shares such a shingle.

The document with the smaller id counts as the source, so of every repeated passage one copy is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.llm.grouping import stored
from kirana.llm.jaccard_join import common_shingles, needed_overlap
from kirana.llm.textarrays import SHINGLE_WORDS, SLICE_BYTES, Words, mix, slices, windows

PASSAGE_WORDS = 50
HASHES = 3
NEEDED_HASHES = 1
PERCENT = 75
SHIFT = 16  # how many words an edit inside a passage may move its ends
SPANS_AT_ONCE = 500  # intervals of one document that are fetched together
WINDOW_FIELDS = ["route", "doc", "at", "last", "low", "high"]
SPANS = ["low", "high", "source_low", "source_high"]
RARE = ["shingle", "doc", "first", "last"]
STRETCHES_AT_ONCE = 1 << 14
CROWDED_BITS = 1 << 27  # of the map of crowded routes; a fuller map costs time, not repeats


def compact_windows(values: np.ndarray, width: int) -> list[tuple[int, int, int, int]]:
    """(low, at, last, high) of every window: the smallest value of ``values[low:high]`` is at ``at``, and last at ``last``.

    All stretches of at least ``width`` in a window that hold one of its smallest values have that
    minimum, so a text that repeats itself has no more windows than another.
    """
    found, open_ranges = [], [(0, len(values))]
    while open_ranges:
        low, high = open_ranges.pop()
        if high - low >= width:
            part = values[low:high]
            places = (np.flatnonzero(part == part.min()) + low).tolist()
            found.append((low, places[0], places[-1], high))
            open_ranges += [(a, b) for a, b in zip([low, *(p + 1 for p in places)], [*places, high]) if b - a >= width]
    return found


def _salts() -> np.ndarray:
    return mix(np.arange(1, HASHES + 1, dtype=np.uint64))


def _windows_of(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = _salts()
        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part.column("text"))
            hashes = words.hashes(fold_case=True)
            columns: list[list[np.ndarray]] = [[] for _ in WINDOW_FIELDS]
            for doc, a, b in zip(part.column("id").to_pylist(), words.of[:-1], words.of[1:]):
                shingles = windows(hashes[a:b])
                for number, salt in enumerate(salts):
                    values = mix(shingles ^ salt)
                    low, at, last, high = np.array(compact_windows(values, width), np.int64).reshape(-1, 4).T
                    # The two lowest bits tell the hash functions apart.
                    route = (values[at] & ~np.uint64(3) | np.uint64(number)).view(np.int64)
                    for column, new in zip(columns, (route, np.full(len(at), doc), at, last, low, high)):
                        column.append(new)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*c, np.zeros(0, np.int64)])) for c in columns],
                                             WINDOW_FIELDS)
    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows sorted by (route, doc, at): each with the route's first window and the previous document's last.

    ``crowded`` names the route from its third window on.
    """
    held = np.zeros((len(WINDOW_FIELDS), 0), np.int64)  # the current route's first window, and the last two documents'
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([held, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
        places = np.arange(rows.shape[1])
        opens = np.append(True, rows[0, 1:] != rows[0, :-1])
        first = np.maximum.accumulate(np.where(opens, places, 0))
        previous = np.maximum.accumulate(np.where(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)), places, 0)) - 1
        new = places >= held.shape[1]
        apart = new & (rows[1] != rows[1, first])
        chained = apart & (previous > first) & (rows[1, np.maximum(previous, 0)] != rows[1, first])
        own, other = np.append(places[apart], places[chained]), np.append(first[apart], previous[chained])
        mine, theirs = rows[:, own], rows[:, other]
        # Where both windows, laid over each other at the shared minimum, allow a common passage.
        before = np.minimum(mine[2] - mine[4], theirs[2] - theirs[4]) + SHIFT
        after = np.minimum(mine[5] - mine[3], theirs[5] - theirs[3]) + SHIFT
        spans = [np.maximum(mine[2] - before, mine[4]), np.minimum(mine[3] + after, mine[5]),
                 np.maximum(theirs[2] - before, theirs[4]), np.minimum(theirs[3] + after, theirs[5])]
        crowded = pa.array(mine[0], mask=own - first[own] < 2)
        yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in (mine[1], theirs[1], mine[0] & 3, *spans)), crowded],
                                         ["doc", "source", "hash", *SPANS, "crowded"])
        last = places[-1]
        keep = sorted({int(first[last]), max(int(previous[last]), int(first[last])), int(last)})
        held = rows[:, keep]


def _over_stretches(values: np.ndarray, width: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over every ``width`` neighbours, by doubling; the last two parts may overlap."""
    size = 1
    while 2 * size <= width:
        values = join(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return join(values[:max(0, len(values) - rest)], values[rest:]) if rest else values


def _crowded_bit(routes: np.ndarray) -> np.ndarray:
    return (routes.view(np.uint64) >> np.uint64(2)) % np.uint64(CROWDED_BITS)


def _crowded_map(met: DataFrame) -> np.ndarray:
    """One bit per possible route, set for the crowded ones."""
    bit = F.expr(f"(shiftrightunsigned(crowded, 2) % {CROWDED_BITS}) + 1")
    rows = (met.where("crowded is not null").groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bits = np.zeros((CROWDED_BITS >> 15, 1 << 12), np.uint8)
    for row in rows:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _crowded_stretches(width: int, crowded: Broadcast):
    """(stretch, doc, at) of all stretches of ``width`` shingles whose smallest hash lies on a crowded route."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, salt = crowded.value, _salts()[0]
        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part.column("text"))
            shingles = windows(words.hashes(fold_case=True))
            bit = _crowded_bit(_over_stretches(mix(shingles ^ salt), width, np.minimum))
            at = np.flatnonzero(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            row = np.searchsorted(words.of, at, side="right") - 1
            inside = at + width + SHINGLE_WORDS - 1 <= words.of[row + 1]
            at, row = at[inside], row[inside]
            content = _over_stretches(shingles, width, lambda a, b: mix(a * np.uint64(3) + b))[at]
            yield pa.RecordBatch.from_arrays([pa.array(content.view(np.int64)), part.column("id").take(pa.array(row)),
                                              pa.array(at - words.of[row])], ["stretch", "doc", "at"])
    return run


def _first_holders(width: int):
    """From stretches sorted by (stretch, doc, at): each of a later document with the first one of the same content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros((3, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([head, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
            opens = np.append(True, rows[0, 1:] != rows[0, :-1])
            first = rows[:, np.maximum.accumulate(np.where(opens, np.arange(rows.shape[1]), 0))]
            later = rows[1] != first[1]
            (_, doc, at), (_, source, source_at) = rows[:, later], first[:, later]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (doc, source, np.zeros_like(doc), at, at + width, source_at, source_at + width)],
                ["doc", "source", "hash", *SPANS])
            head = first[:, -1:]
    return run


def rarest(ranks: np.ndarray, starts: np.ndarray, width: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the ``number`` lowest distinct ranks of each stretch, with the first and the last stretch that chose them."""
    order = np.argsort(ranks, kind="stable")
    before = np.full(len(ranks), -1)  # where the same rank stood last
    same = ranks[order[1:]] == ranks[order[:-1]]
    before[order[1:][same]] = order[:-1][same]
    first, last = np.full(len(ranks), len(ranks)), np.full(len(ranks), -1)
    for begin in range(0, len(starts), STRETCHES_AT_ONCE):
        some = starts[begin:begin + STRETCHES_AT_ONCE]
        values = np.lib.stride_tricks.sliding_window_view(ranks, width)[some]
        values[np.lib.stride_tricks.sliding_window_view(before, width)[some] >= some[:, None]] = np.iinfo(np.uint64).max
        chosen = (np.argpartition(values, number - 1, axis=1)[:, :number] + some[:, None]).reshape(-1)
        stretch = np.repeat(some, number)
        last[chosen] = stretch  # later stretches overwrite earlier ones
        first[chosen[::-1]] = np.minimum(first[chosen[::-1]], stretch[::-1])
    places = np.flatnonzero(last >= 0)
    return places, first[places], last[places]


def _rare_shingles(width: int, number: int, crowded: Broadcast, common: Broadcast):
    """(shingle, doc, first, last): the rarest shingles of all stretches with a smallest hash on a crowded route."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, (known, times) = crowded.value, common.value
        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part.column("text"))
            shingles = windows(words.hashes(fold_case=True))
            if len(shingles) < width:
                continue
            meets = np.zeros(len(shingles) - width + 1, bool)
            for salt in _salts():
                bit = _crowded_bit(_over_stretches(mix(shingles ^ salt), width, np.minimum))
                meets |= (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            starts = np.flatnonzero(meets)
            row = np.searchsorted(words.of, starts, side="right") - 1
            starts = starts[starts + width + SHINGLE_WORDS - 1 <= words.of[row + 1]]
            ranks = mix(shingles) >> np.uint64(24)
            if len(known):
                at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                often = np.where(known[at] == shingles, np.minimum(times[at], (1 << 23) - 1), 0)
                ranks |= often.astype(np.uint64) << np.uint64(40)
            at, first, last = rarest(ranks, starts, width, number)
            row = np.searchsorted(words.of, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[at].view(np.int64)), part.column("id").take(pa.array(row)),
                 *(pa.array(places - words.of[row]) for places in (first, last))], RARE)
    return run


def repeated_runs(own: np.ndarray, other: np.ndarray, passage: int, percent: int = PERCENT) -> list[tuple[int, int, int, int]]:
    """(start, stop, source start, source stop) of the longest stretches of ``own`` that resemble one of ``other``."""
    order = np.argsort(other, kind="stable")
    at = np.minimum(np.searchsorted(other[order], own), len(other) - 1) if len(other) else np.zeros(len(own), int)
    match = other[order][at] == own if len(other) else np.zeros(len(own), bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], match.astype(np.int8), [0]])))
    joined: list[list[tuple[int, int]]] = []
    covered = 0
    for run in edges.reshape(-1, 2).tolist():
        size = run[1] - run[0]
        if joined and (covered + size) * (100 + percent) >= 2 * percent * (run[1] - joined[-1][0][0]):
            joined[-1].append(run)
            covered += size
        else:
            joined.append([run])
            covered = size

    def alike(start: int, stop: int) -> list[tuple[int, int, int, int]]:
        if stop - start < passage:
            return []
        places = order[at[start:stop][match[start:stop]]]
        shift = int(np.median(places - np.flatnonzero(match[start:stop])))
        mine = np.unique(own[start:stop])
        # The stretch as far into the source as most shingles say, or all that it holds of them.
        for low, high in ((max(0, shift), min(len(other), shift + stop - start)), (int(places.min()), int(places.max()) + 1)):
            theirs = np.unique(other[low:high])
            both = len(np.intersect1d(mine, theirs, assume_unique=True))
            if 100 * both >= percent * (len(mine) + len(theirs) - both):
                return [(start, stop, low, high)]
        return []

    # Runs that do not resemble the source together may do so one by one.
    return [found for runs in joined
            for found in alike(runs[0][0], runs[-1][1]) or [one for run in runs for one in alike(*run)]]


def _compared(passage: int):
    """From intervals sorted by pair, a document's before its source's: the repeated passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for doc, source, low, shingles in zip(*(batch.column(n).to_pylist() for n in ("doc", "source", "low", "shingles"))):
                if held is None:
                    held = low, np.frombuffer(shingles, np.uint32)
                    continue
                (begin, own), held = held, None
                for start, stop, first, end in repeated_runs(own, np.frombuffer(shingles, np.uint32), passage):
                    more = SHINGLE_WORDS - 1
                    rows.append((doc, begin + start, stop - start + more, source, low + first, end - first + more))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 6)], PASSAGE)
    return run


PASSAGE = ["doc", "start_word", "n_words", "source", "source_start_word", "source_n_words"]


def _compared_pairs(texts: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """The repeated passages in the intervals of the distinct ``pairs`` (doc, source)."""
    # Both sides of a pair ask for their interval; a document asked for often is read in several rows.
    spans = (pairs.select(F.col("doc").alias("id"), "doc", "source", F.lit(0).alias("side"), "low", "high")
             .union(pairs.select("source", "doc", "source", F.lit(1), "source_low", "source_high")))
    parts = spans.groupBy("id").agg(F.ceil(F.count("*") / SPANS_AT_ONCE).alias("parts"))
    wanted = (spans.join(parts, "id").groupBy("id", F.expr("pmod(xxhash64(doc, source), parts)").alias("part"))
              .agg(F.collect_list(F.struct("doc", "source", "side", "low", "high")).alias("spans")).drop("part"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part.column("text"))
            hashes, rows = words.hashes(fold_case=True), []
            for spans, a, b in zip(part.column("spans").to_pylist(), words.of[:-1], words.of[1:]):
                shingles = windows(hashes[a:b]).astype(np.uint32)
                rows += [(s["doc"], s["source"], s["side"], s["low"], shingles[s["low"]:s["high"]].tobytes()) for s in spans]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc", "source", "side", "low", "shingles"])

    return (texts.join(wanted, "id").select("text", "spans")
            .mapInArrow(fetch, "doc long, source long, side int, low long, shingles binary")
            .repartition("doc", "source").sortWithinPartitions("doc", "source", "side")
            .mapInArrow(_compared(width), ", ".join(f"{name} long" for name in PASSAGE)))


def _intervals(met: DataFrame) -> DataFrame:
    """One row per pair of documents, with the interval that holds all places where they met."""
    return met.groupBy("doc", "source").agg(
        F.countDistinct("hash").alias("hashes"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.min("source_low").alias("source_low"), F.max("source_high").alias("source_high")
    ).where(f"hashes >= {NEEDED_HASHES}").drop("hashes")


def _covered(found: DataFrame, gap: int) -> DataFrame:
    """(doc, start, stop): the shingles in passages of a document; passages at most ``gap`` apart count as one."""
    in_order = Window.partitionBy("doc").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (found.select("doc", F.col("start_word").alias("start"),
                         F.expr(f"start_word + n_words - {SHINGLE_WORDS - 1}").alias("stop"))
            .withColumn("opens", F.coalesce(F.col("start") > reached + gap, F.lit(True)).cast("int"))
            .withColumn("number", F.sum("opens").over(in_order))
            .groupBy("doc", "number").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("number"))


def _uncovered(rare: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """Rows of later documents whose shingle was chosen for a stretch that lies outside all passages in ``found``."""
    covers = _covered(found, width - 1).select(F.col("doc").alias("in"), (F.col("start") - width + 1).alias("begin"),
                                               (F.col("stop") - 1).alias("end"))
    return rare.where("doc > holder.doc").join(covers, F.expr("doc = in and first >= begin and last <= end"), "left_anti")


def _pairs_around(met: DataFrame, compared: DataFrame) -> DataFrame:
    """Pairs of documents with the surroundings of the stretches that ``met``, but for stretches compared before."""
    before = compared.toDF("later", "earlier", *(f"old_{name}" for name in SPANS))
    return _intervals(met.join(before, F.expr("""
        doc = later and source = earlier and low >= old_low and high <= old_high
        and source_low >= old_source_low and source_high <= old_source_high"""), "left_anti").select(
            "doc", "source", F.lit(0).alias("hash"),
            *(F.greatest(F.lit(0), F.col(name) - SHIFT).alias(name) if name.endswith("low") else
              (F.col(name) + SHIFT).alias(name) for name in SPANS)))


def _passages_by_rare_shingles(texts: DataFrame, rare: DataFrame, found: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``found`` with the passages of stretches that it does not cover, looked up by their ``rare`` shingles.

    The first document that holds the shingle is compared before all others, so that large groups of
    near copies take time in proportion to their size.
    """
    shared = Window.partitionBy("shingle")
    rare = stored(rare.withColumn("holder", F.min(F.struct("doc", "first", "last")).over(shared))
                  .withColumn("most", F.max("doc").over(shared)).where("holder.doc < most").drop("most"), "rare-shingles")
    first = _uncovered(rare, found, width).select(
        "doc", F.col("holder.doc").alias("source"), F.col("first").alias("low"), (F.col("last") + width).alias("high"),
        F.col("holder.first").alias("source_low"), (F.col("holder.last") + width).alias("source_high"))
    first = stored(_pairs_around(first, pairs), "pairs-with-first-holders")
    found = stored(found.union(_compared_pairs(texts, first, width)), "passages-of-first-holders")

    extent = [F.min("first").alias("low"), (F.max("last") + width).alias("high")]
    left = _uncovered(rare, found, width).groupBy("shingle", "doc").agg(*extent)
    sources = rare.groupBy("shingle", "doc").agg(*extent).toDF("shingle", "source", "source_low", "source_high")
    others = stored(_pairs_around(left.join(sources, "shingle").where("source < doc").drop("shingle"),
                                  pairs.union(first)), "pairs-with-other-holders")
    return found.union(_compared_pairs(texts, others, width))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per passage found again: where it lies in the document and in the source, counted in words.

    A-Z are read as a-z.  Null texts and texts shorter than a passage have none.  Passages from
    several sources may overlap.  Ids are integers without repeats.
    """
    width = passage_words - SHINGLE_WORDS + 1
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    fields = ", ".join(f"{name} long" for name in ("doc", "source", "hash", *SPANS))
    met = stored(texts.mapInArrow(_windows_of(width), ", ".join(f"{name} long" for name in WINDOW_FIELDS))
                 .repartition("route").sortWithinPartitions("route", "doc", "at")
                 .mapInArrow(_meetings, f"{fields}, crowded long"), "passage-meetings")
    context = docs.sparkSession.sparkContext
    crowded = context.broadcast(_crowded_map(met))
    exact = (texts.mapInArrow(_crowded_stretches(width, crowded), "stretch long, doc long, at long")
             .repartition("stretch").sortWithinPartitions("stretch", "doc", "at")
             .mapInArrow(_first_holders(width), fields))
    pairs = stored(_intervals(met.drop("crowded").union(exact)), "passage-pairs")
    found = stored(_compared_pairs(texts, pairs, width), "passages-of-first-partners")

    number = width - needed_overlap(width, width) + 1
    rare = texts.mapInArrow(_rare_shingles(width, number, crowded, context.broadcast(common_shingles(texts))),
                            ", ".join(f"{name} long" for name in RARE))
    found = _passages_by_rare_shingles(texts, rare, found, pairs, width)
    return found.withColumnsRenamed({"doc": id_column, "source": f"source_{id_column}"})


def without_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the passages cut out of their texts; a document of which no word remains is left out.

    Documents without passages, null texts included, stay as they are.
    """
    names, cuts_column = docs.columns, "cuts"
    while cuts_column in names:
        cuts_column += "_"
    cuts = passages.groupBy(F.col(id_column).alias("cut_id")).agg(
        F.array_distinct(F.collect_list(F.struct("start_word", "n_words"))).alias(cuts_column))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column, SLICE_BYTES):
            words, texts, kept = Words(part.column(text_column)), part.column(text_column).to_pylist(), []
            for row, cuts in enumerate(part.column(cuts_column).to_pylist()):
                first, stop = words.of[row], words.of[row + 1]
                if cuts:
                    gone = np.zeros(stop - first + 1, np.int64)
                    for cut in cuts:
                        gone[cut["start_word"]] += 1
                        gone[min(cut["start_word"] + cut["n_words"], stop - first)] -= 1
                    stays = np.cumsum(gone)[:-1] == 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], stays.astype(np.int8), [0]]))).reshape(-1, 2) + first
                    ends = np.append(words.starts, words.offsets[row + 1])
                    ends[stop] = words.offsets[row + 1]
                    texts[row] = b"".join(words.data[words.starts[a]:ends[b]].tobytes() for a, b in edges).decode()
                kept.append(not cuts or bool(texts[row]))
            columns = [pa.array(texts, part.column(text_column).type) if name == text_column else part.column(name)
                       for name in names]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(kept))

    joined = docs.join(cuts, docs[id_column] == cuts["cut_id"], "left").select(*(docs[c] for c in names), cuts_column)
    return joined.mapInArrow(run, docs.schema)
