"""The full-width panel and the unit-root audit on made-up series, and the panel against a plain Python version."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.operators.reshape import wide_panel
from tempora.plans import  series, vector
from tempora.sources.tables import SCHEMAS


def test_thousands_of_codes_fit_a_panel(spark):
    rows = [(f"s{i}", dt.date(2020, 1, 31), float(i)) for i in range(5000)] + [("s7", dt.date(2020, 2, 29), None)]
    codes = [f"s{i}" for i in reversed(range(5000))] + ["absent"]
    panel = wide_panel(spark.createDataFrame(rows, "series_id string, ts date, value double"), "series_id", "ts", "value", codes)
    got = {r["ts"]: r["values"] for r in panel.collect()}
    assert panel.select(F.map_keys("values")).first()[0] == codes and got[dt.date(2020, 1, 31)]["s41"] == 41.0 and set(got[dt.date(2020, 2, 29)].values()) == {None}


def test_audit_tells_walks_from_noise_at_any_scale(spark, tmp_path):
    rng, rows, walk = random.Random(1), [], 0.0
    day = lambda i: dt.date(2000 + i // 12, i % 12 + 1, 28)
    for i in range(200):
        walk += rng.gauss(0, 1)
        noise = rng.gauss(0, 1)
        shown = {"walk": walk, "scaled": 1e7 + 50 * walk, "noise": noise, "flat": 0.1, "line": 0.1 * i, **({"short": noise} if i < 5 else {})}
        rows += [(c, day(i), day(i + 1), v, None, dt.datetime(2030, 1, 1)) for c, v in shown.items()]
    spark.createDataFrame(rows, SCHEMAS["releases"]).write.parquet(f"{tmp_path}/releases.parquet")
    flags = {"walk": True, "scaled": False, "noise": None, "flat": False, "line": True, "short": True, "unused": True}
    spark.createDataFrame([(c, c, "M", None, None, f, None, None) for c, f in flags.items()], SCHEMAS["series_catalog"]).write.parquet(f"{tmp_path}/series_catalog.parquet")
    got = {r["series_id"]: r for r in vector.stationarity_audit(spark, str(tmp_path)).collect()}
    assert set(got) == set(flags) - {"unused"}
    assert (got["walk"]["needs_difference"], got["walk"]["agrees"], got["scaled"]["agrees"]) == (True, True, False)
    assert (got["noise"]["needs_difference"], got["noise"]["flag"], got["noise"]["agrees"]) == (False, None, None)
    assert math.isclose(got["walk"]["level_stat"], got["scaled"]["level_stat"], rel_tol=1e-6)
    for code, form in (("flat", "level"), ("flat", "diff"), ("line", "diff"), ("short", "level")):
        assert got[code][f"{form}_stat"] is got[code][f"{form}_critical"] is None
