"""Operators on small hand-built series with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tempora.operators import calendars as cal
from tempora.operators import evaluate as ev
from tempora.operators import signals as sg
from tempora.operators import stats as st
from tempora.operators import windows as wn
from tempora.sources.market import daily_bars

D = dt.date
K = ["k"]


def series(spark, values, start=D(2020, 1, 31), key="a"):
    rows, d = [], start
    for v in values:
        rows.append((key, d, v))
        d = d + dt.timedelta(days=31)
    return spark.createDataFrame(rows, "k string, ts date, v double")


def col(df, c, order="ts"):
    return [r[c] for r in df.orderBy(order).collect()]


def test_quarterly_buckets_sum_mean_last(spark):
    df = spark.createDataFrame([("a", D(2020, 1, 15), 1.0), ("a", D(2020, 3, 20), None), ("a", D(2020, 7, 7), 3.0)],
                               "k string, ts date, v double")
    s = cal.resample(df, K, "ts", "v", "quarter_end", "sum", "q")
    assert col(s, "q", "q") == [D(2020, 3, 31), D(2020, 6, 30), D(2020, 9, 30)]
    assert col(s, "v", "q") == [1.0, 0.0, 3.0]
    assert col(cal.resample(df, K, "ts", "v", "quarter_end", "mean", "q"), "v", "q") == [1.0, None, 3.0]
    assert col(cal.resample(df, K, "ts", "v", "quarter_end", "last", "q"), "v", "q") == [1.0, None, 3.0]


def test_business_day_buckets(spark):
    df = spark.createDataFrame([("a", D(2020, 1, 3), 1.0), ("a", D(2020, 1, 5), 2.0), ("a", D(2020, 1, 7), 3.0)],
                               "k string, ts date, v double")
    out = cal.resample(df, K, "ts", "v", "business_day", "last", "d")
    assert [(r["d"], r["v"]) for r in out.orderBy("d").collect()] == [
        (D(2020, 1, 3), 2.0), (D(2020, 1, 6), None), (D(2020, 1, 7), 3.0)]


def test_month_end_spine_crosses_a_leap_day(spark):
    df = spark.createDataFrame([("a", D(2020, 1, 31), 1.0), ("a", D(2020, 2, 29), None), ("a", D(2020, 4, 30), 4.0)],
                               "k string, ts date, v double")
    out = cal.resample(df, K, "ts", "v", "month_end", "last", "m")
    assert col(out, "m", "m") == [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 30)]
    assert col(out, "v", "m") == [1.0, None, None, 4.0]


def test_interpolation_and_fills(spark):
    df = series(spark, [None, 1.0, None, None, 4.0, None])
    assert col(cal.interpolate_linear(df, K, "ts", "v"), "v") == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert col(cal.forward_fill(df, K, "ts", ["v"]), "v") == [None, 1.0, 1.0, 1.0, 4.0, 4.0]
    assert col(cal.backward_fill(df, K, "ts", ["v"]), "v") == [1.0, 1.0, 4.0, 4.0, 4.0, None]


def test_shift_to_previous_month_start(spark):
    df = spark.createDataFrame([(D(2020, 1, 31),), (D(2020, 3, 1),), (D(2020, 4, 15),)], "ts date")
    assert col(cal.shift_month_start(df, "ts"), "shifted") == [D(2020, 1, 1), D(2020, 2, 1), D(2020, 4, 1)]


def test_pct_change_after_forward_fill(spark):
    df = series(spark, [2.0, None, 3.0, 0.0, 0.0, 1.0, -2.0, -1.0])
    assert col(wn.pct_change(df, K, "ts", "v", 1, 1.0), "change") == [None, 0.0, 0.5, -1.0, None, None, -3.0, -0.5]


def test_rolling_mean_needs_full_window(spark):
    df = series(spark, [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0])
    assert col(wn.rolling_mean(df, K, "ts", "v", 3, "m"), "m") == [None, None, 2.0, None, None, None, 6.0]


def test_ewma_examples(spark):
    df = series(spark, [1.0, 2.0, None, 4.0])
    com = [round(x, 6) for x in col(wn.ewma(df, K, "ts", "v", com=3), "ewm")]
    span = [round(x, 6) for x in col(wn.ewma(df, K, "ts", "v", span=5), "ewm")]
    assert com == [1.0, 1.571429, 1.571429, 2.795276]
    assert span == [1.0, 1.6, 1.6, 2.978723]


def test_ewma_constant_and_leading_nulls(spark):
    df = series(spark, [None, None] + [3.5] * 400)
    out = col(wn.ewma(df, K, "ts", "v", span=200), "ewm")
    assert out[:2] == [None, None] and all(abs(x - 3.5) < 1e-12 for x in out[2:])


def test_direction_and_streaks(spark):
    df = series(spark, [2.0, None, 3.0, 0.0, 0.0, 1.0, -2.0, -1.0])
    assert col(sg.direction(df, K, "ts", "v"), "dir") == [0, 0, 1, -1, -1, 1, -1, -1]
    dirs = spark.createDataFrame([(i, d) for i, d in enumerate([0, 1, 1, 1, -1, -1, -1, 1])], "ts int, growth_dir int")
    s = sg.signed_streak(dirs, [], "ts")
    assert col(s, "streak") == [0, 1, 2, 3, -1, -2, -3, 1]
    assert col(sg.reversal_alert(s, [], "ts"), "danger") == [0, 0, 0, 0, 1, 0, 0, 0]


def test_true_range(spark):
    bars = spark.createDataFrame([("t", D(2020, 1, 1), 11.0, 9.0, 10.0), ("t", D(2020, 1, 2), 15.0, 13.0, 14.0),
                                  ("t", D(2020, 1, 3), 12.0, 8.0, 9.0)],
                                 "ticker string, ts date, high double, low double, close double")
    assert col(sg.true_range(bars, ["ticker"], "ts"), "tr") == [2.0, 5.0, 6.0]


def test_density_histogram_two_bins_and_constant(spark):
    df = spark.createDataFrame([("a", float(x)) for x in range(5)] + [("c", 7.0), ("c", 7.0), ("n", None)],
                               "g string, r double")
    h = {(r["g"], r["bin"]): r for r in st.density_histogram(df, ["g"], "r", 2).collect()}
    assert (h[("a", 1)]["bin_lo"], h[("a", 1)]["bin_hi"], h[("a", 2)]["bin_hi"]) == (0.0, 2.0, 4.0)
    assert (h[("a", 1)]["density"], h[("a", 2)]["density"]) == pytest.approx((0.2, 0.3))
    assert (h[("c", 1)]["bin_lo"], h[("c", 2)]["bin_hi"]) == (6.5, 7.5)
    assert h[("c", 1)]["count"] + h[("c", 2)]["count"] == 2 and ("n", 1) not in h


def test_mape_keeps_the_sign(spark):
    df = spark.createDataFrame([("a", 2.0, 1.0), ("a", 0.0, 1.0), ("a", -4.0, -2.0), ("b", None, 1.0)],
                               "k string, actual double, predicted double")
    got = {r["k"]: r for r in ev.mape(df, K).collect()}
    assert got["a"]["mape"] == pytest.approx(0.0) and got["a"]["mape_abs"] == pytest.approx(0.5)
    assert got["b"]["n"] == 0 and got["b"]["mape"] is None


def test_time_split_sizes(spark):
    df = series(spark, [1.0] * 90)
    split = ev.time_split(df, K, "ts", 0.7)
    assert split.where(F.col("split") == "train").count() == 62
    gap = ev.time_split(df, K, "ts", rows=70, gap=1)
    assert [gap.where(F.col("split") == s).count() for s in ("train", "gap", "test")] == [70, 1, 19]


def test_expanding_folds_cover_the_tail(spark):
    df = series(spark, [1.0] * 23)
    f = ev.expanding_folds(df, K, "ts", 10)
    tests = f.where(F.col("role") == "test").groupBy("fold").count().collect()
    assert sorted(r["count"] for r in tests) == [2] * 10
    fold1 = f.where(F.col("fold") == 1)
    assert fold1.where(F.col("role") == "train").count() == 3


def test_empty_input_gives_empty_output(spark):
    df = spark.createDataFrame([], "k string, ts date, v double")
    assert cal.resample(df, K, "ts", "v", "month_end", "last").count() == 0
    assert wn.ewma(df, K, "ts", "v", com=3).count() == 0
    assert sg.direction(df, K, "ts", "v").count() == 0


def test_results_ignore_input_order_and_partitioning(spark):
    vals = [float((i * 37) % 11) if i % 7 else None for i in range(300)]
    df = series(spark, vals)
    a = col(wn.ewma(df, K, "ts", "v", com=6), "ewm")
    b = col(wn.ewma(df.repartition(7).orderBy(F.rand(3)), K, "ts", "v", com=6), "ewm")
    assert all((x is None and y is None) or abs(x - y) < 1e-12 for x, y in zip(a, b))


def test_one_key_never_affects_another(spark):
    a = series(spark, [1.0, 2.0, 3.0, 4.0], key="a")
    b = series(spark, [100.0, None, -5.0, 0.0], key="b")
    alone = col(wn.ewma(a, K, "ts", "v", com=3), "ewm")
    both = wn.ewma(a.unionByName(b), K, "ts", "v", com=3).where("k = 'a'")
    assert col(both, "ewm") == alone


def test_daily_bars_merge_copies_and_skip_nan(spark):
    t = dt.datetime
    # Made-up prints: one copy, one NaN price, one late arrival, one NULL size.
    rows = [(1, "X", t(2020, 1, 2, 10), t(2020, 1, 2, 10), 10.0, 5.0, "A", None),
            (1, "X", t(2020, 1, 2, 10), t(2020, 1, 2, 10), 10.0, 5.0, "A", None),
            (2, "X", t(2020, 1, 2, 9, 31), t(2020, 1, 2, 9, 31), float("nan"), 1.0, "A", None),
            (5, "X", t(2020, 1, 2, 9, 45), t(2020, 1, 3, 9), 12.0, None, "A", "out_of_seq"),
            (3, "X", t(2020, 1, 2, 15), t(2020, 1, 2, 15), 11.0, 2.0, "A", None)]
    df = spark.createDataFrame(rows, "print_id long, ticker string, printed_at timestamp_ntz, received_at timestamp_ntz, "
                                     "price double, size double, venue string, cond string")
    df = df.withColumn("price", F.when(F.isnan("price"), None).otherwise(F.col("price")))
    bar = daily_bars(df).first()
    assert (bar["open"], bar["high"], bar["low"], bar["close"]) == (12.0, 12.0, 10.0, 11.0)
    assert bar["volume"] == 8.0 and bar["n_prints"] == 4


def test_scaled_values_return_to_their_own_scale(spark):
    df = series(spark, [2.0, 4.0, None, 10.0])
    scaled = st.minmax_scale(df, K, "v", F.lit(True), -1.0, 1.0)
    back = scaled.withColumn("back", st.inverse_minmax(F.col("scaled"), F.col("mn"), F.col("mx"), -1.0, 1.0))
    assert col(back, "scaled") == [-1.0, -0.5, None, 1.0]
    assert col(back, "back") == [2.0, 4.0, None, 10.0]
