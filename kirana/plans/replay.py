"""Replay of every incoming batch in batch_id order, each applied all or nothing.

A batch is judged against the tables as left by the accepted batches before it, so acceptance is a
sequential fold.  Looping over batches would run one Spark job per batch; instead the fold is
decided in rounds of set-based jobs over all batches at once:

* Rules that do not depend on earlier batches (unknown customer or product, bad status, total,
  quantity, price or discount, keys already in the stored tables) are evaluated once for all
  batches.  A batch breaking any of them is refused.
* The rules that do depend on earlier batches -- an order or item id reused from an earlier
  accepted batch, a line whose order only an earlier accepted batch supplies, stock consumed by
  earlier accepted batches -- are checked against two bounds on the accepted set: the batches
  already known to be accepted (a lower bound) and those plus every batch not yet refused (an upper
  bound).  A check that passes against both bounds surely passes, one that fails against both surely
  fails.  A batch is decided when all its checks are sure.
* Each round decides at least the earliest open batch (every batch before it is decided, so the
  two bounds agree for it) and usually many more.  Decisions are appended to an outcome log after
  every round, and a stopped run resumes from that log without deciding or applying any batch twice.

Per-product stock use is a running sum over batches, computed per product by a window over one
pre-aggregated row per (product, batch), so its size is bounded by the number of batches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators import changes as chg
from kirana.operators.integrity import failed_rules, flag_membership
from kirana.schemas import ORDER_STATUSES
from kirana.session import new_run_dir
from kirana.sources.tables import load_table, read_written, write_table
from kirana.sources.versions import new_version, publish

ACCEPTED, REFUSED, OPEN = "accepted", "refused", "open"

OUTCOMES = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("orders_added", T.LongType()), T.StructField("lines_added", T.LongType()),
    T.StructField("violations", T.LongType()),
])

_DECISIONS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("decision", T.StringType()),
                           T.StructField("round", T.IntegerType()), T.StructField("attempt", T.StringType())])


class _Inputs:
    """Batch rows and the per-batch key tables the rounds work on, each computed once."""

    def __init__(self, spark: SparkSession, source: str, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir
        self.customers = load_table(spark, source, "shop_customers")
        self.products = load_table(spark, source, "shop_products")
        self.orders = load_table(spark, source, "shop_orders")
        self.items = load_table(spark, source, "order_items")
        bo = chg.with_default_status(load_table(spark, source, "incoming_orders").distinct())
        bo = self._stage(flag_membership(bo, "order_id", self.orders.select("order_id"), "_stored"), "batch_orders")
        bi = load_table(spark, source, "incoming_items").distinct()
        bi = flag_membership(bi, "item_id", self.items.select("item_id"), "_stored")
        own_orders = bo.select("batch_id", "order_id", F.lit(True).alias("_own")).distinct()
        bi = (bi.join(own_orders, ["batch_id", "order_id"], "left")
              .withColumn("_own", F.coalesce("_own", F.lit(False))))
        bi = flag_membership(bi, "order_id", self.orders.select("order_id"), "_order_stored")
        bi = self._stage(bi, "batch_items")
        self.batch_orders, self.batch_items = bo, bi
        self.static = self._stage(self._static_violations(bo, bi), "static_violations")
        # The keys a batch shares with other batches, in one table:
        #   order -- an order id the batch adds that the stored tables do not hold,
        #   item  -- likewise for item ids,
        #   needs -- a line whose order is neither in its own batch nor stored (item_id, order_id).
        keys = (bo.where(~F.col("_stored")).select(F.lit("order").alias("kind"), "batch_id",
                                                    F.col("order_id").alias("key"), F.lit(None).cast("bigint").alias("ref"))
                .unionByName(bi.where(~F.col("_stored")).select(F.lit("item").alias("kind"), "batch_id",
                                                                F.col("item_id").alias("key"),
                                                                F.lit(None).cast("bigint").alias("ref")))
                .unionByName(bi.where(~F.col("_own") & ~F.col("_order_stored"))
                             .select(F.lit("needs").alias("kind"), "batch_id", F.col("item_id").alias("key"),
                                     F.col("order_id").alias("ref")))
                .distinct())
        keys = self._stage(keys, "shared_keys")
        self.shared = keys
        self.new_orders = keys.where(F.col("kind") == "order").select("batch_id", F.col("key").alias("order_id"))
        self.new_items = keys.where(F.col("kind") == "item").select("batch_id", F.col("key").alias("item_id"))
        self.needs_order = keys.where(F.col("kind") == "needs").select("batch_id", F.col("key").alias("item_id"),
                                                                       F.col("ref").alias("order_id"))
        stock = self.products.groupBy("product_id").agg(F.coalesce(F.min("stock_qty"), F.lit(0)).alias("stock"))
        self.demand = self._stage(bi.groupBy("batch_id", "product_id").agg(F.sum("quantity").alias("demand"))
                                  .join(stock, "product_id", "left")
                                  .withColumn("stock", F.coalesce("stock", F.lit(0))), "demand")
        self.batches = bo.select("batch_id").unionByName(bi.select("batch_id")).distinct()

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write a work table into the run folder and read it back.

        This cuts the lineage like a checkpoint, and the planner sees the table's real size, so
        small tables (the decisions, for example) are broadcast instead of shuffled.
        """
        path = f"{self.work_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _static_violations(self, bo: DataFrame, bi: DataFrame) -> DataFrame:
        bo = flag_membership(bo, "customer_id", self.customers.select("customer_id"), "_known_customer")
        bi = flag_membership(bi, "product_id", self.products.select("product_id"), "_known_product")
        order_rules = {"unknown_customer": F.col("_known_customer"), "order_exists": ~F.col("_stored"),
                       "bad_status": F.col("status").isin(*ORDER_STATUSES),
                       "negative_total": F.col("total_amount") >= 0}
        item_rules = {"item_exists": ~F.col("_stored"), "unknown_product": F.col("_known_product"),
                      "bad_quantity": F.col("quantity") > 0, "bad_price": F.col("unit_price") > 0,
                      "bad_discount": F.col("discount_pct").between(0, 100)}
        ov = bo.select("batch_id", F.lit("order").alias("entity"), F.col("order_id").alias("id"),
                       F.explode(failed_rules(order_rules)).alias("rule"))
        iv = bi.select("batch_id", F.lit("item").alias("entity"), F.col("item_id").alias("id"),
                       F.explode(failed_rules(item_rules)).alias("rule"))
        return ov.unionByName(iv).distinct()


def _first_batches(keys: DataFrame, key: str, decisions: DataFrame) -> DataFrame:
    """Per key: the earliest accepted batch holding it and the earliest batch not refused."""
    d = keys.join(decisions, "batch_id")
    return d.groupBy(key).agg(
        F.min(F.when(F.col("decision") == ACCEPTED, F.col("batch_id"))).alias("acc_first"),
        F.min(F.when(F.col("decision") != REFUSED, F.col("batch_id"))).alias("poss_first"))


def _stock_use(inp: _Inputs, decisions: DataFrame) -> DataFrame:
    """Per (batch, product): demand, stock, and stock taken before it by accepted / not-refused batches."""
    d = inp.demand.join(decisions, "batch_id")
    w = Window.partitionBy("product_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return (d.withColumn("taken_low", F.coalesce(F.sum(F.when(F.col("decision") == ACCEPTED, F.col("demand"))).over(w), F.lit(0)))
            .withColumn("taken_high", F.coalesce(F.sum(F.when(F.col("decision") != REFUSED, F.col("demand"))).over(w), F.lit(0))))


def _checks(inp: _Inputs, decisions: DataFrame) -> DataFrame:
    """(batch_id, sure_ok, sure_bad) for every state-dependent check of every batch.

    Order and item ids share one aggregation: per (kind, key), the earliest accepted batch and the
    earliest batch not refused that hold it.
    """
    held = inp.shared.where(F.col("kind") != "needs")
    firsts = (held.join(decisions, "batch_id")
              .groupBy("kind", "key")
              .agg(F.min(F.when(F.col("decision") == ACCEPTED, F.col("batch_id"))).alias("acc_first"),
                   F.min(F.when(F.col("decision") != REFUSED, F.col("batch_id"))).alias("poss_first")))
    reused = (held.join(firsts, ["kind", "key"])
              .select("batch_id", (F.col("poss_first") >= F.col("batch_id")).alias("ok"),
                      (F.col("acc_first") < F.col("batch_id")).alias("bad")))
    suppliers = firsts.where(F.col("kind") == "order").select(F.col("key").alias("ref"), "acc_first", "poss_first")
    supplied = (inp.shared.where(F.col("kind") == "needs").join(suppliers, "ref", "left")
                .select("batch_id", F.coalesce(F.col("acc_first") < F.col("batch_id"), F.lit(False)).alias("ok"),
                        F.coalesce(F.col("poss_first") >= F.col("batch_id"), F.lit(True)).alias("bad")))
    use = _stock_use(inp, decisions)
    stock = use.select("batch_id", (F.col("stock") - F.col("taken_high") - F.col("demand") >= 0).alias("ok"),
                       (F.col("stock") - F.col("taken_low") - F.col("demand") < 0).alias("bad"))
    return reused.unionByName(supplied).unionByName(stock)


def _log_round(decided: DataFrame, log_path: str, round_no: int) -> int:
    """Append one round's decisions to the log in a folder of their own; returns how many there were.

    Each write goes to a new attempt folder, so a round re-run after a stop never collides with a
    half-written one, and the count comes from the written files' footers.
    """
    path = f"{log_path}/round={round_no}/attempt={uuid.uuid4().hex}"
    decided.select("batch_id", "decision").write.mode("errorifexists").parquet(path)
    return decided.sparkSession.read.parquet(path).count()


def _load_decisions(spark: SparkSession, log_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_DECISIONS).parquet(log_path)
    except AnalysisException:
        return None


def replay_order_batches_job(spark: SparkSession, source: str, output_dir: str,
                             max_rounds: int | None = None) -> DataFrame | None:
    """Decide every batch, write the final tables and the outcome table; returns the outcomes.

    Decisions are appended to ``<output_dir>/decision_log`` after every round.  Running again with
    the same ``output_dir`` resumes from that log.  The final tables are written once every batch is
    decided.  ``max_rounds`` may end the run earlier: nothing is then published and ``None`` returned.
    """
    # Work tables are rebuilt by every run in a folder of its own; a resumed run relies only on the
    # decision log, never on work tables a stopped run may have left half written.
    inp = _Inputs(spark, source, f"{output_dir}/work/{uuid.uuid4().hex}")
    log_path = f"{output_dir}/decision_log"
    statically_bad = inp.static.select("batch_id").distinct().withColumn("_bad", F.lit(True))
    initial = inp._stage(inp.batches.join(statically_bad, "batch_id", "left")
                         .select("batch_id", F.when(F.col("_bad"), F.lit(REFUSED)).otherwise(F.lit(OPEN))
                                 .alias("decision")), "initial_decisions")
    logged = _load_decisions(spark, log_path)
    if logged is None:
        _log_round(initial.where(F.col("decision") == REFUSED), log_path, 0)
        last_round = 0
    else:
        last_round = logged.agg(F.max("round")).first()[0] or 0

    def current() -> DataFrame:
        # Rebuilt from the log each round, so the plan never grows with the number of rounds.
        done = _load_decisions(spark, log_path).groupBy("batch_id").agg(F.first("decision").alias("_logged"))
        return (initial.join(done, "batch_id", "left")
                .select("batch_id", F.coalesce("_logged", "decision").alias("decision")))

    decisions = current()
    open_left = decisions.where(F.col("decision") == OPEN).count()
    round_no = last_round
    while open_left > 0 and (max_rounds is None or round_no - last_round < max_rounds):
        round_no += 1
        checks = _checks(inp, decisions)
        verdict = (checks.groupBy("batch_id")
                   .agg(F.bool_or("bad").alias("any_bad"), F.bool_and("ok").alias("all_ok")))
        decided = (decisions.where(F.col("decision") == OPEN).join(verdict, "batch_id", "left")
                   .select("batch_id",
                           F.when(F.coalesce("any_bad", F.lit(False)), F.lit(REFUSED))
                           .when(F.coalesce("all_ok", F.lit(True)), F.lit(ACCEPTED))
                           .otherwise(F.lit(OPEN)).alias("decision"))
                   .where(F.col("decision") != OPEN))
        newly = _log_round(decided, log_path, round_no)
        if newly == 0:
            raise RuntimeError(f"replay round {round_no} decided no batch")
        open_left -= newly
        decisions = current()
    if open_left > 0:
        return None
    return _publish(spark, inp, decisions, output_dir)


def _publish(spark: SparkSession, inp: _Inputs, decisions: DataFrame, output_dir: str) -> DataFrame:
    accepted = decisions.where(F.col("decision") == ACCEPTED).select("batch_id")
    new_orders = inp.batch_orders.join(accepted, "batch_id", "left_semi")
    new_items = inp.batch_items.join(accepted, "batch_id", "left_semi")
    version = new_version(output_dir)
    write_table(chg.as_order_rows(new_orders), f"{version}/appended/shop_orders")
    write_table(chg.as_item_rows(new_items), f"{version}/appended/order_items")
    write_table(chg.reduce_stock(inp.products, new_items), f"{version}/tables/shop_products")

    final = decisions
    of = _first_batches(inp.new_orders, "order_id", final)
    itf = _first_batches(inp.new_items, "item_id", final)
    dyn_orders = (inp.new_orders.join(of, "order_id").where(F.col("acc_first") < F.col("batch_id"))
                  .select("batch_id", F.lit("order").alias("entity"), F.col("order_id").alias("id"),
                          F.lit("order_exists").alias("rule")))
    dyn_items = (inp.new_items.join(itf, "item_id").where(F.col("acc_first") < F.col("batch_id"))
                 .select("batch_id", F.lit("item").alias("entity"), F.col("item_id").alias("id"),
                         F.lit("item_exists").alias("rule")))
    unsupplied = (inp.needs_order.join(of.select("order_id", "acc_first"), "order_id", "left")
                  .where(~F.coalesce(F.col("acc_first") < F.col("batch_id"), F.lit(False)))
                  .select("batch_id", F.lit("item").alias("entity"), F.col("item_id").alias("id"),
                          F.lit("unknown_order").alias("rule")))
    short = (_stock_use(inp, final).where(F.col("stock") - F.col("taken_low") - F.col("demand") < 0)
             .select("batch_id", F.lit("product").alias("entity"), F.col("product_id").alias("id"),
                     F.lit("short_stock").alias("rule")))
    violations = (inp.static.unionByName(dyn_orders).unionByName(dyn_items).unionByName(unsupplied)
                  .unionByName(short).distinct()
                  .groupBy("batch_id").agg(F.count("*").alias("violations")))
    added_orders = new_orders.groupBy("batch_id").agg(F.count_distinct("order_id").alias("orders_added"))
    added_lines = new_items.groupBy("batch_id").agg(F.count_distinct("item_id").alias("lines_added"))
    outcomes = (final.join(violations, "batch_id", "left").join(added_orders, "batch_id", "left")
                .join(added_lines, "batch_id", "left")
                .select("batch_id", (F.col("decision") == ACCEPTED).alias("accepted"),
                        F.coalesce("orders_added", F.lit(0)).cast("bigint").alias("orders_added"),
                        F.coalesce("lines_added", F.lit(0)).cast("bigint").alias("lines_added"),
                        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))
    write_table(outcomes, f"{version}/outcomes")
    publish(spark, version)
    return read_written(spark, f"{version}/outcomes", OUTCOMES)


def replay_order_batches(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Per incoming batch: accepted or not, orders and lines added, and its violation count."""
    return replay_order_batches_job(spark, source, out_dir or new_run_dir(spark, "replay_order_batches"))
