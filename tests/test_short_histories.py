"""Short histories and dates without values keep their rows; a backtest's report counts what its interval covers."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tempora.operators import reshape, seasonal

DAY = dt.date(2024, 1, 1)


def test_keys_with_one_and_two_rows_get_their_mean(spark):
    rows = [("one", DAY, 5.0), ("two", DAY, 4.0), ("two", DAY + dt.timedelta(9), 8.0)]
    rows += [("long", DAY + dt.timedelta(i), 10.0 + i) for i in range(60)]
    model, hist = seasonal.fit_trend_season(spark.createDataFrame(rows, "k string, ts date, y double"), ["k"], "ts", "y")
    found = seasonal.score(hist, model, ["k"], "ts").collect()
    assert len(found) == len(rows)
    assert {round(r["yhat"], 9) for r in found if r["k"] == "one"} == {5.0}
    assert {round(r["yhat"], 9) for r in found if r["k"] == "two"} == {6.0}
    assert seasonal.changepoint_deltas(model, ["k"]).groupBy("k").count().where("count = 25").count() == 3


def test_null_value_adds_a_date_and_hides_nothing(spark):
    rows = [("a", DAY, None), ("a", DAY, 1.0), ("a", DAY + dt.timedelta(1), None)]
    panel = reshape.wide_panel(spark.createDataFrame(rows, "k string, ts date, v double"), "k", "ts", "v", ["a", "b"])
    assert {r["ts"]: r["values"] for r in panel.collect()} == {DAY: {"a": 1.0, "b": None}, DAY + dt.timedelta(1): {"a": None, "b": None}}
