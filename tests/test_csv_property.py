"""CSV round trips keep arbitrary text exactly (random text, including quotes, commas and newlines)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kirana.sources.csv import read_csv, write_csv

TEXT = st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=20)
AWKWARD = st.sampled_from(['"', '""', ",", "\n", "\r\n", " ", " ", "", "a,b", 'say "hi"', "\\", "#", "\u0000"])


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(TEXT, AWKWARD, st.none()), min_size=200, max_size=200))
def test_round_trip_is_exact(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("csv") / "t")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    write_csv(df.repartition(3), path)
    back = {r.i: r.t for r in read_csv(spark, path, schema=df.schema).collect()}
    assert back == dict(enumerate(texts))
