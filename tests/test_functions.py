"""Column expressions against plain Python."""

import hashlib
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dropgrid.functions import band_weight, exact_ratio, minute_floor, prep_minutes_expr


def _half_away(num: int, den: int, places: int) -> Decimal:
    q = Fraction(num, den) * 10**places
    whole = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
    return Decimal(whole if q >= 0 else -whole).scaleb(-places)


@settings(max_examples=3, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**9)),
        min_size=20,
        max_size=40,
    )
)
def test_exact_ratio_rounds_half_away_from_zero(spark, pairs):
    pairs = pairs + [(201, 200), (-201, 200), (202, 201), (1, 8), (-1, 8), (0, 5)]
    df = spark.createDataFrame(pairs, "s long, n long")
    got = df.select("s", "n", exact_ratio(F.col("s"), F.col("n"), 2).alias("r2"), exact_ratio(F.col("s"), F.col("n"), 4).alias("r4"))
    for r in got.collect():
        assert r.r2 == _half_away(r.s, r.n, 2), (r.s, r.n)
        assert r.r4 == _half_away(r.s, r.n, 4), (r.s, r.n)


def test_exact_ratio_zero_denominator_is_null(spark):
    r = spark.createDataFrame([(5, 0)], "s long, n long").select(exact_ratio(F.col("s"), F.col("n"), 4).alias("r")).first()
    assert r.r is None


def test_prep_minutes_match_python_md5(spark):
    ids = [1, 7, 9, 11, 2**40 + 3, 2000000000003]
    rows = spark.createDataFrame([(i,) for i in ids], "order_id long").select(
        "order_id", prep_minutes_expr(F.col("order_id")).alias("s"), prep_minutes_expr(F.col("order_id"), False).alias("u")
    )
    for r in rows.collect():
        h = int(hashlib.md5(str(r.order_id).encode()).hexdigest()[:8], 16)
        signed = h - 2**32 if h >= 2**31 else h
        assert r.u == 5 + h % 11
        assert r.s == 5 + int(Fraction(signed, 1) - 11 * int(signed / 11))
    assert {r.order_id: r.s for r in rows.collect()}[1] == -5


def test_band_weight_and_minute_floor(spark):
    import datetime as dt

    ts = [dt.datetime(2025, 1, 1, h, 59, 59, 999999) for h in range(24)]
    rows = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz").select(
        "t", band_weight(F.col("t")).alias("w"), minute_floor(F.col("t")).alias("m")
    )
    expect = {8: 5, 9: 5, 16: 4, 17: 4, **{h: 2 for h in range(10, 16)}}
    for r in rows.collect():
        assert r.w == expect.get(r.t.hour, 1)
        assert r.m == r.t.replace(second=0, microsecond=0)
