"""Sheet order dates: the native parser against a plain-Python statement of the three spellings."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kirana.sources.sheet import parse_sheet_date

SPELLINGS = [
    (re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"), lambda m: (m[3], m[1], m[2])),
    (re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})"), lambda m: (m[1], m[2], m[3])),
    (re.compile(r"([0-9]{2})-([0-9]{2})-([0-9]{4})"), lambda m: (m[3], m[2], m[1])),
]


def expected_date(text):
    if text is None:
        return None
    for pattern, ymd in SPELLINGS:
        m = pattern.fullmatch(text)
        if m:
            y, mo, d = (int(x) for x in ymd(m))
            try:
                return dt.date(y, mo, d) if y >= 1 else None
            except ValueError:
                return None
    return None


def date_like():
    n = st.integers(0, 40).map(str)
    year = st.integers(1, 2999).map(lambda y: f"{y:04d}")
    two = st.integers(0, 40).map(lambda v: f"{v:02d}")
    return st.one_of(
        st.builds(lambda m, d, y: f"{m}/{d}/{y}", n, n, year),
        st.builds(lambda y, m, d: f"{y}-{m}-{d}", year, two, two),
        st.builds(lambda d, m, y: f"{d}-{m}-{y}", two, two, year),
        st.text(alphabet="0123456789/- ", max_size=11), st.none())


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(date_like(), min_size=300, max_size=300))
def test_sheet_dates_match_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, order_date string")
    got = {r.i: r.d for r in df.select("i", parse_sheet_date("order_date").alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected_date(t), (t, got[i], expected_date(t))
