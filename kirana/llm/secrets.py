"""Credentials in texts, told apart by how many owners and repositories of the corpus hold the same value.

Documentation, templates and licence-like headers carry example credentials that everybody copies; a live
credential is found with one owner only.  Fixed patterns find assignments, access keys and long hexadecimal
values.  Key-like strings outside these patterns are too common to report each, so they are reported only
when a single owner of the whole corpus holds them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.grouping import stored

# Kind of finding, in the order of reports: its pattern (group 1 is the secret value) and the fewest characters of
# that value.
KINDS = {
    "assign": (r"""(?i)(?=[psta])(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,}+)", 32),
    "keylike": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])"
                r"(?=[A-Z0-9+/_-]*[a-z])([A-Za-z0-9+/_-]++)", 20),
}
COMMON_PARTS = 1000
BLOCK = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _sums(values: Column) -> Column:
    """0, followed by the sum of the first one, two, ... elements."""
    return F.aggregate(values, F.array(F.lit(0).cast("long")),
                       lambda sums, value: F.concat(sums, F.array(F.element_at(sums, -1) + value)))


def running_totals(values: Column) -> Column:
    """The sum of each element and all before it.

    Sums are built within blocks and the blocks are then shifted, as appending to one long array
    copies it every time.
    """
    def block_sums(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK)), lambda number: _sums(
            F.slice(values, (number * BLOCK + 1).cast("int"), BLOCK)))

    def joined(blocks: Column) -> Column:
        shifts = F.slice(_sums(F.transform(blocks, lambda sums: F.element_at(sums, -1))), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, shifts, lambda sums, shift: F.transform(
            F.slice(sums, 2, BLOCK), lambda total: total + shift)))

    return _once(_once(values, block_sums), joined)


def _spans(kind: str, order: int, pattern: str, fewest: int) -> Column:
    """The findings of one kind, from the column ``kind`` of its matches: what lies between them gives their places."""
    matches = F.col(kind)
    between = F.slice(F.split("text", pattern, -1), F.lit(1), F.size(matches))
    ends = running_totals(F.zip_with(between, matches, lambda gap, match: (
        F.char_length(gap) + F.char_length(match)).cast("long")))
    found = F.zip_with(matches, ends, lambda match, end: F.struct(
        (end - F.char_length(match)).alias("start"), F.lit(order).alias("order"), end.alias("end"),
        F.lit(kind).alias("kind"), F.regexp_extract(match, pattern, 1).alias("value")))
    long_enough = F.filter(found, lambda span: F.char_length(span["value"]) >= fewest)
    hashed = F.transform(long_enough, lambda span: F.struct(
        span["start"], span["order"], span["end"], span["kind"], F.xxhash64(span["value"]).alias("value_hash")))
    return F.when(F.size(matches) > 0, hashed).otherwise(F.array().cast(
        "array<struct<start:bigint,order:int,end:bigint,kind:string,value_hash:bigint>>"))


def _frequencies(findings: DataFrame) -> DataFrame:
    """(value_hash, owners, repositories, findings) of each value; a repository belongs to its owner."""
    per_owner = (findings.groupBy("value_hash", "owner", "repository").agg(F.count("*").alias("n"))
                 .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"), F.sum("n").alias("n")))
    return per_owner.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"),
                                               F.sum("n").alias("findings"))


def _with_frequency(findings: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``findings`` with the owners and repositories of their value.

    Values that make up more than a thousandth of all findings are fewer than a thousand; they are
    broadcast, so no task receives all findings of one value.
    """
    total = frequencies.agg(F.sum("findings")).first()[0] or 0
    counts = frequencies.select("value_hash", "owners", "repositories", (F.col("findings") * COMMON_PARTS > total).alias("common"))
    common = F.broadcast(counts.where("common"))
    rare = findings.join(common.select("value_hash"), "value_hash", "left_anti")
    return findings.join(common, "value_hash").unionByName(rare.join(counts.where("not common"), "value_hash"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source",
                 repository_column: str = "doc_id") -> DataFrame:
    """The credentials in each text, with the number of owners and repositories that hold the same value.

    Returns the id and ``spans``: (kind, start, end, owners, repositories) ordered by start and then kind, with
    places counted in code points and the end exclusive.  All findings of the first three ``KINDS`` are returned,
    but those of ``keylike`` (20 or more letters, digits and ``+/_-`` with a capital, a small letter and a digit among
    them) only if one owner alone holds the value.  Spans of different kinds may overlap.

    A null text has no spans.  Null owners count as one owner, null repositories as one repository of their owner.
    Repeated rows give repeated rows with equal spans, and do not count as further repositories.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[owner_column].cast("string").alias("owner"),
                        docs[repository_column].cast("string").alias("repository"),
                        F.coalesce(docs[text_column], F.lit("")).alias("text"))
    matched = texts.select("*", *[F.regexp_extract_all("text", F.lit(pattern), 0).alias(kind)
                                  for kind, (pattern, _) in KINDS.items()])
    placed = matched.select("id", "owner", "repository", F.concat(*[
        _spans(kind, order, *KINDS[kind]) for order, kind in enumerate(KINDS)]).alias("found"))
    rows = stored(placed.withColumn("row", F.xxhash64("id", "owner", "repository", "found")), "secret-candidates")

    findings = (rows.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("span"))
                .withColumn("value_hash", F.col("span.value_hash")))
    known = _with_frequency(findings.drop("owner", "repository"), stored(_frequencies(findings), "secret-frequencies"))
    reported = known.where("span.kind != 'keylike' or owners = 1").groupBy("row").agg(F.array_sort(F.collect_set(
        F.struct("span.start", "span.order", "span.end", "span.kind", "owners", "repositories"))).alias("spans"))
    spans = F.transform("spans", lambda span: F.struct(*[span[name].alias(name) for name in (
        "kind", "start", "end", "owners", "repositories")]))
    with_spans = rows.where(F.size("found") > 0).join(reported, "row", "left")
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,owners:bigint,repositories:bigint>>")
    return (with_spans.select(F.col("id").alias(id_column), F.coalesce(spans, none).alias("spans"))
            .union(rows.where(F.size("found") == 0).select("id", none)))
