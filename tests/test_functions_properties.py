"""Column functions against plain Python statements of the same rules (hypothesis)."""

from __future__ import annotations

import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bestshelf.functions import text as T

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
ALPHABET = st.sampled_from(list('ab.<>:"/\\|?*_ 쌀면원,0123456789+\n-'))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def py_safe(s):
    return re.sub(r'[<>:"/\\|?*]', "_", s)


def py_stem(name):
    return os.path.splitext(name)[0]


def py_amount(s):
    if s is None:
        return None
    t = s.strip()
    if t.endswith("원"):
        t = t[:-1]
    t = t.replace(",", "")
    return int(t) if re.fullmatch(r"[0-9]{1,18}", t) else None


@SETTINGS
@given(values=TEXTS)
def test_safe_name_rule_and_laws(spark, values):
    got = spark_values(spark, values, T.safe_name)
    twice = spark_values(spark, got, T.safe_name)
    assert got == [py_safe(v) for v in values]
    assert [len(g) for g in got] == [len(v) for v in values] and twice == got


@SETTINGS
@given(values=TEXTS)
def test_file_stem_matches_splitext(spark, values):
    names = [v.replace("/", "").replace("\n", "") for v in values]
    assert spark_values(spark, names, T.file_stem) == [py_stem(n) for n in names]


@SETTINGS
@given(values=TEXTS)
def test_price_amount_rule(spark, values):
    assert spark_values(spark, values, T.price_amount) == [py_amount(v) for v in values]


@SETTINGS
@given(values=st.lists(st.sampled_from(list(T.MISSING_TOKENS) + [" N/A", "N/A ", "x", "na"]),
                       min_size=1, max_size=30))
def test_missing_tokens_whole_value(spark, values):
    want = [None if v in T.MISSING_TOKENS else v for v in values]
    assert spark_values(spark, values, T.null_if_missing) == want


@SETTINGS
@given(codes=st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 10**9)),
                                st.one_of(st.none(), st.integers(0, 10**9))),
                      min_size=1, max_size=20))
def test_listing_url_rule(spark, codes):
    base = T.DEFAULT_BASE_URL
    df = spark.createDataFrame([(i, g, s) for i, (g, s) in enumerate(codes)],
                               "i long, g long, s long")
    got = [r[0] for r in df.orderBy("i").select(T.listing_url("g", "s")).collect()]
    want = []
    for g, s in codes:
        if g is None:
            want.append(base)
        else:
            want.append(f"{base}?groupCode={g}" + (f"&subGroupCode={s}" if s else ""))
    assert got == want
