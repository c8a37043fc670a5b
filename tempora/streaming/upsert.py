"""Upsert of landed release files into a stored table of each observation's latest value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempora.sources.releases import latest_release
from tempora.sources.tables import SCHEMAS
from tempora.streaming.versions import merge_stream

STORE_SCHEMA = "series_id string, obs_date date, vintage date, value double"
_COLUMNS = ["series_id", "obs_date", "vintage", "value"]


def merge_releases(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored values, replaced where the batch has a later vintage."""
    return latest_release(stored.unionByName(batch.select(*_COLUMNS))).select(*_COLUMNS)


def run_upsert(spark: SparkSession, landing: str, store: str, checkpoint: str, files_per_batch: int = 16) -> DataFrame:
    """Merge every landed file that ``checkpoint`` has not seen, and return the stored table.

    Safe to rerun, and to restart after a stop at any point. Each batch writes the whole table anew; it has one row
    per observation, so fewer, larger batches cost least.
    """
    stream = spark.readStream.schema(SCHEMAS["releases"]).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return merge_stream(stream, store, STORE_SCHEMA, checkpoint, merge_releases)
