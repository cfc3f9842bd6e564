"""First-row-per-key operators and the exact median against pandas, on random rows."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kirana.operators import cleaning, positions, profiling


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 10**6), st.one_of(st.none(), st.integers(0, 12))),
                min_size=1, max_size=150, unique_by=lambda r: r[0]))
def test_matches_pandas(spark, rows):
    df = spark.createDataFrame(rows, "line_no long, product_id long").repartition(4)
    pdf = pd.DataFrame(rows, columns=["line_no", "product_id"]).sort_values("line_no")
    kept = pdf.drop_duplicates(subset=["product_id"], keep="first")
    assert sorted(r.line_no for r in cleaning.dedup_keep_first(df, ["product_id"]).collect()) == sorted(kept.line_no)
    flags = {r.line_no: r.is_duplicate for r in cleaning.flag_duplicates(df, ["product_id"]).collect()}
    assert flags == dict(zip(pdf.line_no, pdf.duplicated(subset=["product_id"])))
    assert profiling.duplicate_count(df, ["product_id"]).first()["duplicates"] == int(pdf.duplicated(subset=["product_id"]).sum())
    survivors = cleaning.first_positions(df, ["product_id"]).selectExpr("_first AS line_no")
    numbered = positions.global_index(survivors, "line_no", buckets=3).orderBy("row_index").collect()
    assert [(r.row_index, r.line_no) for r in numbered] == list(kept.reset_index(drop=True).line_no.items())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.integers(0, 50).map(lambda v: v / 10)),
                min_size=0, max_size=120))
def test_median_matches_pandas(spark, values):
    import math
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    got = positions.exact_median(df, "rating")
    want = pd.Series(values, dtype="float64").median()
    assert (got is None and math.isnan(want)) or got == want
