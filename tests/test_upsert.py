"""Upsert of release batches: equal to the latest release over committed batches, idempotent, restartable."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tempora.sources.releases import latest_release
from tempora.sources.tables import SCHEMAS
from tempora.streaming.upsert import STORE_SCHEMA, merge_releases, run_upsert
from tempora.streaming.versions import commits, merge_version, read_version

D = dt.date
T = dt.datetime


def _rows():
    # Made-up release rows: revisions, an older vintage landing late, a NULL newest value, odd codes.
    return [
        ("A 1#", D(2020, 1, 31), D(2020, 2, 5), 1.0, "prelim", T(2020, 2, 5, 8)),
        ("A 1#", D(2020, 1, 31), D(2020, 3, 5), 1.5, "final", T(2020, 3, 5, 8)),
        ("A 1#", D(2020, 2, 29), D(2020, 3, 5), 2.0, None, T(2020, 3, 5, 8)),
        ("B%", D(2020, 1, 31), D(2020, 2, 9), 7.0, None, T(2020, 2, 9, 8)),
        ("B%", D(2020, 1, 31), D(2020, 4, 9), None, "final", T(2020, 4, 9, 8)),
        ("A 1#", D(2020, 1, 31), D(2020, 2, 20), 9.0, None, T(2020, 4, 20, 8)),
        ("B%", D(2020, 1, 31), D(2020, 2, 9), 7.0, None, T(2020, 2, 9, 8)),
    ]


def _batches(spark):
    df = spark.createDataFrame(_rows(), SCHEMAS["releases"])
    months = sorted({r[5].month for r in _rows()})
    return df, [df.where(df.released_at.substr(6, 2).cast("int") == m) for m in months]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _merge(store, batch, number, stream="a"):
    return merge_version(store, STORE_SCHEMA, batch, number, stream, merge_releases)


def test_merged_batches_equal_latest_and_replays_change_nothing(spark):
    df, batches = _batches(spark)
    store = tempfile.mkdtemp(prefix="store-")
    for i, b in enumerate(batches):
        assert _merge(store, b, i)
        expect = latest_release(spark.createDataFrame(
            [r for r in _rows() if r[5].month <= sorted({x[5].month for x in _rows()})[i]], SCHEMAS["releases"]))
        assert _same(read_version(spark, store, STORE_SCHEMA), expect.select("series_id", "obs_date", "vintage", "value"))
    assert not _merge(store, batches[0], 0)
    final = read_version(spark, store, STORE_SCHEMA)
    assert _same(final, latest_release(df).select("series_id", "obs_date", "vintage", "value"))
    assert {r["value"] for r in final.where("series_id = 'B%'").collect()} == {None}
    assert _merge(store, batches[0], 0, "another stream") and commits(spark, store).count() == len(batches) + 1


def test_version_without_commit_is_never_read(spark):
    _, batches = _batches(spark)
    store = tempfile.mkdtemp(prefix="store-")
    _merge(store, batches[0], 0)
    before = read_version(spark, store, STORE_SCHEMA).count()

    def stopped(stored, batch):
        merge_releases(stored, batch).write.parquet(f"{store}/version-half")
        raise KeyboardInterrupt
    with pytest.raises(KeyboardInterrupt):
        merge_version(store, STORE_SCHEMA, batches[1], 1, "a", stopped)
    assert read_version(spark, store, STORE_SCHEMA).count() == before
    assert _merge(store, batches[1], 1) and read_version(spark, store, STORE_SCHEMA).count() > before


def test_stream_restart_resumes_without_loss(spark):
    df, batches = _batches(spark)
    landing, store, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "store-", "ckpt-"))
    for i, b in enumerate(batches[:2]):
        b.coalesce(1).write.parquet(f"{landing}/b{i}")
    run_upsert(spark, landing + "/*", store, ckpt, 1)
    for i, b in enumerate(batches[2:], start=2):
        b.coalesce(1).write.parquet(f"{landing}/b{i}")
    out = run_upsert(spark, landing + "/*", store, ckpt, 1)
    done = commits(spark, store)
    again = run_upsert(spark, landing + "/*", store, ckpt, 1)
    expect = latest_release(df).select("series_id", "obs_date", "vintage", "value")
    assert _same(out, expect) and _same(again, expect)
    assert done.select("stream").distinct().count() == 1 and done.count() == len(batches)


def test_new_checkpoint_skips_no_data(spark):
    df, batches = _batches(spark)
    store = tempfile.mkdtemp(prefix="store-")
    for b in (batches[0], df):
        landing, ckpt = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="ckpt-")
        b.coalesce(1).write.parquet(f"{landing}/b")
        out = run_upsert(spark, landing + "/*", store, ckpt)
    assert _same(out, latest_release(df).select("series_id", "obs_date", "vintage", "value"))
