"""Groups of documents whose sets of 5-word shingles overlap by three quarters or more, without misses.

The join rests on points of counts: a document's shingles are hashed into groups, and the overlap of
two documents is at most the sum, over the groups, of the smaller count.  Points lie in an R-tree,
whose boxes bound the overlap of whole subtrees the same way, and pairs that survive are verified on
the shingles themselves.

Counts of unrelated texts differ little from each other, so one tree over a whole corpus would
compare nearly everything with everything.  Documents are therefore first routed by their rarest
shingles: two sets that overlap enough share one of the first ``n - ceil(0.75 n) + 1`` shingles in
any common order.  Within a route the work goes in two steps.  Every document is compared with the
route's first one, by its point and then by its shingles, which joins large groups of near copies in
linear time.  Where a route still holds documents of different groups, trees find the pairs across
groups.  Pairs inside a group are never enumerated, as they cannot change it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.grouping import connected_components, stored, tiled
from kirana.llm.textarrays import SLICE_BYTES, Words, mix, shingle_set, slices

PERCENT = 75
LEAST_COUNT_GROUPS = 64
LEAF_POINTS = 64
ORDERED_SHINGLES = 1 << 19
COUNTED_AT_ONCE = 400_000
REPORTED_COUNT = 4


def _sets(part: pa.RecordBatch) -> list[np.ndarray]:
    words = Words(part.column("text"))
    hashes = words.hashes(fold_case=True)
    return [shingle_set(hashes[a:b]) for a, b in zip(words.of[:-1], words.of[1:])]


def needed_overlap(size_a, size_b, percent: int = PERCENT):
    """The least intersection with which two sets of these sizes are linked."""
    return -(-percent * (size_a + size_b) // (100 + percent))


def _point(shingles: np.ndarray) -> bytes:
    """Counts per group; larger sets have more groups, a power of two, so that the bound stays sharp."""
    groups = max(LEAST_COUNT_GROUPS, 1 << len(shingles).bit_length())
    counts = np.bincount(((shingles >> np.uint64(20)) & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    width, kind = (b"1", "u1") if counts.max() < 256 else (b"4", "<u4")
    packer = zlib.compressobj(1, strategy=zlib.Z_HUFFMAN_ONLY)  # most counts are 0, 1 or 2: about two bits each
    return width + packer.compress(counts.astype(kind).tobytes()) + packer.flush()


def _counts(point: bytes, groups: int | None = None) -> np.ndarray:
    """The counts of a point, added up to fewer ``groups`` if asked for."""
    counts = np.frombuffer(zlib.decompress(memoryview(point)[1:]), "u1" if point[:1] == b"1" else "<u4")
    return counts if groups in (None, len(counts)) else counts.reshape(-1, groups).sum(axis=0)


def _may_overlap(one: bytes, two: bytes, percent: int) -> bool:
    a, b = _counts(one), _counts(two)
    size_a, size_b = int(a.sum()), int(b.sum())
    if 100 * min(size_a, size_b) < percent * max(size_a, size_b):
        return False
    groups = min(len(a), len(b))
    return int(np.minimum(_counts(one, groups), _counts(two, groups)).sum()) >= needed_overlap(size_a, size_b, percent)


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of up to ``ORDERED_SHINGLES`` very common shingles, sorted, and about how common each is.

    They only decide the order in which documents list their shingles, so that a passage found
    everywhere does not route anything; any table gives the same links.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def report() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= REPORTED_COUNT
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])],
                                              ["shingle", "times"])

        for part in slices(batches, "text", SLICE_BYTES):
            held += _sets(part)
            if sum(map(len, held)) > COUNTED_AT_ONCE:
                yield report()
                held = []
        if held:
            yield report()

    rows = (docs.select("text").mapInArrow(run, "shingle long, times long").groupBy("shingle")
            .agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(ORDERED_SHINGLES).toPandas())
    shingles, times = rows["shingle"].to_numpy(np.int64).view(np.uint64), rows["times"].to_numpy(np.int64)
    order = np.argsort(shingles)
    return shingles[order], times[order]


def shingle_routes(docs: DataFrame, percent: int) -> DataFrame:
    """(id, node, n_shingles, counts, routes): ``node`` names the document's set; copies within a task route once."""
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def routes(found: np.ndarray, common: np.ndarray, times: np.ndarray) -> np.ndarray:
        size = len(found) - -(-percent * len(found) // 100) + 1
        if len(common):
            at = np.minimum(np.searchsorted(common, found), len(common) - 1)
            weight = np.where(common[at] == found, times[at], 0)
            found = found[np.argsort(weight, kind="stable")]
        return found[:size]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, times = shared.value
        seen: set[int] = set()
        for part in slices(batches, "text", SLICE_BYTES):
            sets = _sets(part)
            nodes = [int(mix(found * np.uint64(len(found) * 2 + 1)).sum(dtype=np.uint64) >> np.uint64(1)) if len(found)
                     else None for found in sets]
            lists = []
            for found, node in zip(sets, nodes):
                lists.append([] if node is None or node in seen else routes(found, common, times).view(np.int64))
                seen.add(node)
            if len(seen) > 1_000_000:
                seen = set()
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(nodes, pa.int64()), pa.array([len(found) for found in sets], pa.int64()),
                 pa.array(map(_point, sets), pa.binary()), pa.array(lists, pa.list_(pa.int64()))],
                ["id", "node", "n_shingles", "counts", "routes"])

    return docs.mapInArrow(run, "id long, node long, n_shingles long, counts binary, routes array<long>")


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (route, node, size, largest) in order: the rows of routes with two nodes or more, with the first of them."""
    route = node = None
    head = np.zeros((3, 1), np.int64)
    for batch in batches:
        routes, *columns = (column.to_numpy() for column in batch.columns)
        if not len(routes):
            continue
        rows = np.stack(columns)
        opens = np.append(True, routes[1:] != routes[:-1])
        fresh = opens | np.append(True, rows[0, 1:] != rows[0, :-1])
        if routes[0] == route:
            opens[0], fresh[0] = False, rows[0, 0] != node
        begins = np.maximum.accumulate(np.where(opens, np.arange(len(routes)), -1))
        heads = np.where(begins < 0, head, rows[:, begins])
        later = fresh & ~opens
        yield pa.RecordBatch.from_arrays([pa.array(column[later]) for column in (routes, *rows, *heads)],
                                         ["route", "node", "size", "largest", "first", "first_size", "first_largest"])
        route, node, head = routes[-1], rows[0, -1], heads[:, -1:]


def _overlapping(percent: int):
    """From members sorted behind the head of their group: (a, b) of the members linked with the head."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, head_set = None, np.zeros(0, np.uint64)
        for batch in batches:
            linked = []
            for a, b, data in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "shingles"))):
                found = np.frombuffer(data, np.uint64)
                if a == b:
                    head, head_set = a, found
                    continue
                if a != head:
                    raise ValueError("a member came before the head of its group")
                if len(found) * 100 >= percent * len(head_set) and len(head_set) * 100 >= percent * len(found):
                    both = np.concatenate([found, head_set])
                    both.sort()
                    if (both[1:] == both[:-1]).sum() >= needed_overlap(len(found), len(head_set), percent):
                        linked.append((a, b))
            columns = list(zip(*linked)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])
    return run


def bounded(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose summed smaller counts allow enough overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            enough = [_may_overlap(one, two, percent)
                      for one, two in zip(batch.column("one").to_pylist(), batch.column("two").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(enough, pa.bool_()))

    one, two = points.toDF("a", "one"), points.toDF("b", "two")
    return pairs.join(two, "b").join(one, "a").select("a", "b", "one", "two").mapInArrow(run, "a long, b long")


def verified(pairs: DataFrame, texts: Callable[[DataFrame], DataFrame], percent: int, members: int = 2000) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose sets overlap enough; a head's members are spread over tasks.

    ``texts`` gives (b, text) for a table of nodes ``b``.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            sets = pa.array([found.tobytes() for found in _sets(part)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("b"), sets], ["b", "shingles"])

    pairs = stored(pairs, "bounded-pairs")
    heads = pairs.groupBy("a").agg(F.ceil(F.count("*") / members).cast("int").alias("parts"))
    rows = pairs.join(heads, "a").select("a", "b", F.expr("int(pmod(xxhash64(b), parts))").alias("part"))
    rows = rows.union(heads.select("a", F.col("a").alias("b"), F.explode(F.expr("sequence(0, parts - 1)"))))
    sets = texts(rows.select("b").distinct()).mapInArrow(describe, "b long, shingles binary")
    return (rows.join(sets, "b").repartition("a", "part").sortWithinPartitions("a", "part", F.expr("a != b"))
            .select("a", "b", "shingles").mapInArrow(_overlapping(percent), "a long, b long"))


class CountTree:
    """An R-tree of points of counts; a box keeps the largest count per group, the smallest set and the highest limit.

    ``largest`` limits the size of the sets that a point can be linked with.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, largest: np.ndarray, rows: np.ndarray):
        own = counts[rows]
        self.rows, self.most, self.least, self.limit = rows, own.max(axis=0), sizes[rows].min(), largest[rows].max()
        self.children: list[CountTree] = []
        if len(rows) > LEAF_POINTS:
            order = rows[np.argsort(own[:, (self.most - own.min(axis=0)).argmax()], kind="stable")]
            del own
            self.children = [CountTree(counts, sizes, largest, half) for half in np.array_split(order, 2)]
        else:
            self.counts, self.sizes, self.largest = own, sizes[rows], largest[rows]

    def meet(self, other: CountTree, percent: int) -> Iterator[np.ndarray]:
        """Pairs of rows whose limits and whose bounded overlap allow a link, with that bound in thousandths of both sizes."""
        if (self.limit < other.least or other.limit < self.least or
                np.minimum(self.most, other.most).sum(dtype=np.int64) < needed_overlap(self.least, other.least, percent)):
            return
        if self.children and (not other.children or len(self.rows) >= len(other.rows)):
            for child in self.children:
                yield from child.meet(other, percent)
        elif other.children:
            for child in other.children:
                yield from self.meet(child, percent)
        else:
            a, b = np.nonzero((self.largest[:, None] >= other.sizes) & (self.sizes[:, None] <= other.largest))
            overlap = np.minimum(self.counts[a], other.counts[b]).sum(axis=1, dtype=np.int64)
            enough = overlap >= needed_overlap(self.sizes[a], other.sizes[b], percent)
            a, b, overlap = a[enough], b[enough], overlap[enough]
            yield np.stack([self.rows[a], other.rows[b], 1000 * overlap // (self.sizes[a] + other.sizes[b])])


def _tree_pairs(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _runs(batches, ["route", "first", "second"]):
            node, group, side, largest = (tile.column(name).to_numpy() for name in ("node", "component", "side", "largest"))
            points = tile.column("counts").to_pylist()
            groups = min(len(_counts(point)) for point in points)
            counts = [_counts(point, groups) for point in points]
            width = np.min_scalar_type(max(int(count.max()) for count in counts))
            counts = np.stack([count.astype(width) for count in counts])
            sizes = counts.sum(axis=1, dtype=np.int64)
            rows = np.arange(len(node))
            inside = tile.column("first")[0].as_py() == tile.column("second")[0].as_py()
            sides = [rows, rows] if inside else [rows[side == 0], rows[side == 1]]
            if not all(map(len, sides)):
                continue
            trees = [CountTree(counts, sizes, largest, part) for part in sides]
            for a, b, bound in trees[0].meet(trees[1], percent):
                across = group[a] != group[b]
                low, high = np.minimum(node[a], node[b])[across], np.maximum(node[a], node[b])[across]
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array(bound[across])], ["a", "b", "bound"])
    return run


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Sorted rows cut into runs of equal keys, also where a run spans batches."""
    held: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy() for key in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for start, stop in zip(edges[:-1], edges[1:]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield joined()
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield joined()


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) per row: its group is named after the smallest id in it.

    Two texts are linked when their sets of 5-word shingles (A-Z read as a-z; a shorter text is one
    shingle) have 100 * intersection >= ``percent`` * union.  Null texts and texts without words
    have no shingles and stay alone.  Ids are integers without repeats.
    """
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    profiles = stored(shingle_routes(texts, percent), "shingle-routes")
    nodes = profiles.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    # Two sets share nothing that comes before the first route on which both lie, in the order of all
    # shingles.  So on that route a set can only be linked with sets up to the size ``largest``.
    routed = profiles.select(F.posexplode("routes").alias("place", "route"), "node", F.col("n_shingles").alias("size"))
    largest = F.expr(f"{100 + percent} * (size - place) div {percent} - size").alias("largest")
    met = stored(routed.select("route", "node", "size", largest).repartition("route")
                 .sortWithinPartitions("route", "node").mapInArrow(
                     _met, "route long, node long, size long, largest long, first long, first_size long, first_largest long"),
                 "routes-met")

    points = stored(met.select("node").union(met.select("first")).distinct()
                    .join(profiles.select("node", "counts"), "node").dropDuplicates(["node"]), "shingle-counts")

    def texts_of(wanted: DataFrame) -> DataFrame:
        ids = stored(wanted.join(nodes.withColumnRenamed("node", "b"), "b"), "wanted-texts")
        return texts.join(ids, "id").select("b", "text")

    tested = met.where("first_size <= largest and size <= first_largest").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(verified(bounded(tested, points, percent), texts_of, percent), "similar-pairs")
    groups = stored(connected_components(links), "first-groups")  # of known size, so that the large side need not be shuffled

    # Routes on which three sets or more met, of different groups (two were compared above).  Of those
    # with the same members the first in the order of all shingles counts, which has the highest limits.
    members = met
    for name in ("node", "first"):
        members = members.join(groups.toDF(name, f"{name}_group"), name, "left").withColumn(
            f"{name}_group", F.coalesce(f"{name}_group", name))
    crossings = stored(members.groupBy("route").agg(F.count("*").alias("later"), F.bool_or(
        F.expr("node_group != first_group")).alias("mixed")).where("later > 1 and mixed").select("route"), "crossings")
    members = members.join(crossings, "route", "left_semi")
    columns = ["route", "node", "size", "largest", "component"]
    rows = stored(members.select("route", "node", "size", "largest", "node_group").toDF(*columns).union(
        members.select("route", "first", "first_size", "first_largest", "first_group").distinct())
        .withColumn("late", F.expr("largest < size")).drop("size"), "crossed-routes")
    crossed = (rows.groupBy("route", "component").agg(
        F.count("*").alias("size"), F.count_if("late").alias("late"), F.sum("largest").alias("limits"),
        F.bit_xor(F.xxhash64("node")).alias("members"))
        .groupBy("route").agg(F.sum("size").alias("size"), F.sum("late").alias("late"),
                              F.max(F.struct("size", "component")).alias("main"), F.sum("limits").alias("limits"),
                              F.bit_xor("members").alias("members"))
        .groupBy("size", "members").agg(F.max_by(F.struct("*"), F.struct("limits", "route")).alias("of"))
        .select("of.*").where("late < size")
        .select("route", F.col("main.component").alias("main"), F.expr("late > main.size").alias("mostly_late")))
    # Neither two sets with limits below their own sizes can be linked, nor do two of one group need to
    # meet: the larger of these parts of a route is the major one.
    crossed = (rows.join(crossed, "route").withColumn("minor", F.expr("if(mostly_late, not late, component != main)"))
               .select("route", "node", "largest", "component", "minor"))
    meeting = (tiled(crossed, "route", "node", "minor").join(points, "node")
               .repartition("route", "first", "second").sortWithinPartitions("route", "first", "second"))
    pairs = stored(meeting.mapInArrow(_tree_pairs(percent), "a long, b long, bound long").groupBy("a", "b")
                   .agg(F.max("bound").alias("bound")).join(tested, ["a", "b"], "left_anti"), "tree-pairs")
    # The likeliest partner of every set comes first; of the other pairs only those count that would still join two groups.
    nearest = stored(pairs.groupBy("b").agg(F.max_by("a", F.struct("bound", "a")).alias("a")).select("a", "b").union(
        pairs.groupBy("a").agg(F.max_by("b", F.struct("bound", "b")).alias("b"))).distinct(), "nearest-pairs")
    links = links.union(stored(verified(bounded(nearest, points, percent), texts_of, percent), "similar-pairs"))
    groups = stored(connected_components(links), "nearest-groups")
    others = pairs.select("a", "b").join(nearest, ["a", "b"], "left_anti")
    for name in ("a", "b"):
        others = others.join(groups.toDF(name, f"{name}_group"), name, "left")
    others = others.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b")
    links = links.union(stored(verified(bounded(others, points, percent), texts_of, percent), "similar-pairs"))

    groups = stored(connected_components(links), "similar-groups")
    named = groups.join(nodes.withColumnRenamed("id", "smallest"), groups["id"] == nodes["node"]).groupBy("component").agg(
        F.min("smallest").alias("smallest"))
    member = groups.join(named, "component").select(F.col("id").alias("node"), "smallest")
    alone = nodes.withColumnRenamed("id", "first")
    return (profiles.select("id", "node", "n_shingles").join(alone, "node", "left").join(member, "node", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("smallest", "first", "id").alias("component_id")))
