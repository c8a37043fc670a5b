"""Small column and row helpers checked against plain Python on hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tempora.functions.columns import rate_spread
from tempora.operators import reshape as rs
from tempora.operators import signals as sg
from tempora.operators import windows as wn

D = dt.date
K = ["k"]


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, ts date, v double")


def by_key(df, cols, order=("k", "ts")):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*order).collect()]


def test_change_flag_is_null_safe_and_true_on_first_row(spark):
    rows = [("a", D(2020, 1, d), v) for d, v in enumerate([1.0, 1.0, None, None, -1.0, -1.0, 1.0], start=1)]
    rows += [("b", D(2020, 1, 1), -1.0)]
    got = by_key(frame(spark, rows).withColumn("c", wn.change_flag("v", K, "ts")), ["k", "c"])
    assert got == [("a", True), ("a", False), ("a", True), ("a", False), ("a", True), ("a", False), ("a", True),
                   ("b", True)]


def test_carry_nonzero_keeps_leading_zeros(spark):
    vals = [0.0, 0.0, 1.0, 0.0, None, -1.0, 0.0]
    rows = [("a", D(2020, 1, d), v) for d, v in enumerate(vals, start=1)]
    df = frame(spark, rows).withColumn("c", wn.carry_nonzero("v", K, "ts"))
    assert [r[1] for r in by_key(df, ["k", "c"])] == [0, 0, 1, 1, 1, -1, -1]


def test_difference_grid_equals_shifted_subtraction(spark):
    xs = [3.0, 5.0, None, 10.0, 4.0, 8.0]
    rows = [("a", D(2021, 1, d), v) for d, v in enumerate(xs, start=1)] + [("b", D(2021, 1, 1), 2.0)]
    df = wn.difference_grid(frame(spark, rows), K, "ts", ["v"], [1, 2, 5])
    got = by_key(df, ["k", "v_d1", "v_d2", "v_d5"])

    def d(i, k):
        return None if i < k or xs[i] is None or xs[i - k] is None else xs[i] - xs[i - k]

    assert got[:6] == [("a", d(i, 1), d(i, 2), d(i, 5)) for i in range(6)]
    assert got[6] == ("b", None, None, None)


def test_undifference_rebuilds_levels_from_actual_bases(spark):
    levels = [10.0, 12.0, 11.0, 15.0]
    changes = [None, 1.5, -2.0, 3.0]
    df = spark.createDataFrame([("a", D(2020, m, 1), lv, ch) for m, lv, ch in zip(range(1, 5), levels, changes)],
                               "k string, ts date, level double, change double")
    got = [r[0] for r in df.orderBy("ts").select(wn.undifference("level", "change", 1, K, "ts")).collect()]
    assert got == [None, 11.5, 10.0, 14.0]


def test_regime_score_signs_each_quadrant(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "regime int")
    assert [r[0] for r in df.orderBy("regime").select(sg.regime_score(F.col("regime"))).collect()] == [1, 2, -1, -2]


def test_first_and_last_rows_per_key(spark):
    rows = [("a", D(2020, 1, d), float(d)) for d in range(1, 6)] + [("b", D(2020, 1, 1), 9.0)]
    last = by_key(rs.last_rows(frame(spark, rows), K, "ts", 2), ["k", "v"])
    first = by_key(rs.first_rows(frame(spark, rows), K, "ts", 2), ["k", "v"])
    assert last == [("a", 4.0), ("a", 5.0), ("b", 9.0)]
    assert first == [("a", 1.0), ("a", 2.0), ("b", 9.0)]


def test_top_k_drops_zeros_and_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("x", 0.5), ("b", 0.2), ("a", 0.2), ("z", 0.0), ("n", None), ("c", 0.1)],
                               "feature string, importance double")
    got = [tuple(r) for r in rs.top_k(df, "importance", "feature", 3).orderBy("rank").collect()]
    assert got == [("x", 0.5, 1), ("a", 0.2, 2), ("b", 0.2, 3)]
    assert rs.top_k(df, "importance", "feature", 10).count() == 4


def test_rate_spread_in_fractions(spark):
    df = spark.createDataFrame([(4.5, 1.25), (None, 1.0)], "long double, short double")
    got = [r[0] for r in df.select(rate_spread("long", "short")).collect()]
    assert abs(got[0] - 0.0325) < 1e-12 and got[1] is None


def test_shared_position_ewmas_equal_separate_ones(spark):
    vals = [1.0, None, 3.0, 2.5, None, None, 7.0, 4.0, 0.5, 2.0] * 30
    rows = [("a", D(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(vals)]
    rows += [("b", D(2020, 1, 1), None), ("b", D(2020, 1, 2), 5.0)]
    df = frame(spark, rows)
    both = wn.ewmas(df, K, "ts", {"e5": ("v", wn.alpha_of(span=5)), "e30": ("v", wn.alpha_of(span=30))})
    one = wn.ewma(wn.ewma(df, K, "ts", "v", out="e5", span=5), K, "ts", "v", out="e30", span=30)
    got, want = by_key(both, ["k", "ts", "e5", "e30"]), by_key(one, ["k", "ts", "e5", "e30"])
    assert len(got) == len(want) == len(rows)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        for a, b in zip(g[2:], w[2:]):
            assert (a is None and b is None) or abs(a - b) <= 1e-12 * max(1.0, abs(b))
