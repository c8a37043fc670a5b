"""Tables with hundreds of series: panels keep them as data, files and tasks follow their number."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from tempora.sources.export import export_series_csv
from tempora.sources.releases import ingest_releases
from tempora.sources.tables import SCHEMAS

SERIES, YEARS = 400, 9


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One quarterly series and hundreds of monthly random walks, made up for these tests."""
    rng, base = np.random.default_rng(5), str(tmp_path_factory.mktemp("many"))
    months = [dt.date(2010 + m // 12, m % 12 + 1, 1) for m in range(12 * YEARS)]
    codes = ["growth"] + [f"m{i}" for i in range(SERIES)]
    rows = [(c, d, d + dt.timedelta(20), float(v), None, dt.datetime.combine(d, dt.time()) + dt.timedelta(20))
            for c in codes for d, v in zip(months[::3] if c == "growth" else months, np.cumsum(rng.normal(size=len(months))))]
    spark.createDataFrame(rows, SCHEMAS["releases"]).write.parquet(f"{base}/releases.parquet")
    catalog = [(c, c, "Q" if c == "growth" else "M", "index", None, False, "made up", None) for c in codes]
    spark.createDataFrame(catalog, SCHEMAS["series_catalog"]).write.parquet(f"{base}/series_catalog.parquet")
    return base


def _files(root):
    return len([p for p in root.rglob("part-*") if "series_id=" in str(p)])


def test_clean_releases_are_few_files_per_series(spark, folder, tmp_path):
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    ingest_releases(read("releases"), read("series_catalog"), str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert SERIES < _files(tmp_path / "clean") <= SERIES + 1 + 8
    assert spark.read.parquet(str(tmp_path / "clean")).count() == read("releases").count()


def test_export_is_few_files_per_series(spark, folder, tmp_path):
    export_series_csv(spark, spark.read.parquet(f"{folder}/releases.parquet"), str(tmp_path / "out"))
    assert SERIES < _files(tmp_path / "out") <= SERIES + 1 + 8
