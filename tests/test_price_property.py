"""The native price expression against a plain-Python statement of the same rule, on random text."""

from __future__ import annotations

import math
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kirana.functions.prices import parse_price

# Unicode White_Space characters, the set trimmed at both ends of the price text.
WHITE_SPACE = "".join(map(chr, [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_price(text):
    if text is None:
        return 0.0
    cleaned = text.replace("₹", "").replace(",", "").replace('"', "").strip(WHITE_SPACE)
    return float(cleaned) if NUMBER.fullmatch(cleaned) else 0.0


# Digits, number signs, currency noise, letters, Unicode spaces (no-break, em, ideographic), a tab,
# a control character that is not white space, and a non-ASCII digit.
ALPHABET = "0123456789.eE+-₹,\" $RsN/Acalu\xa0\u2003\u3000\t\x1f\u0663"


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=400, max_size=400))
def test_parse_price_matches_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, final_price string")
    got = {r.i: r.price for r in df.select("i", parse_price("final_price").alias("price")).collect()}
    for i, t in enumerate(texts):
        want = expected_price(t)
        assert (math.isinf(want) and got[i] == want) or got[i] == want, (t, got[i], want)


def test_white_space_set_is_unicode_white_space():
    # Every character of the trimmed set is a separator or a control character.
    assert all(unicodedata.category(c) in ("Zs", "Zl", "Zp", "Cc") for c in WHITE_SPACE)
