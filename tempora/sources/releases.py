"""Release history of coded economic series: latest values, ingest, catalog and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import clean_code, nan_to_null
from tempora.operators.joins import sized_broadcast


def latest_release(releases: DataFrame, keys=("series_id", "obs_date"), vintage: str = "vintage",
                   value: str = "value") -> DataFrame:
    """Newest published value of every observation.

    One partial aggregation keyed by (series, observation date): a hot series
    spreads over its many dates, and map-side combine keeps the shuffle small.
    The value is the one of the greatest vintage, even when it is NULL.
    """
    keys = list(keys)
    newest = F.max_by(F.struct(F.col(vintage).alias("v"), nan_to_null(value).alias("x")), F.col(vintage))
    return (releases.groupBy(*keys)
            .agg(newest.alias("_n"))
            .select(*keys, F.col("_n.v").alias(vintage), F.col("_n.x").alias(value)))


def catalog_view(catalog: DataFrame) -> DataFrame:
    """Catalog with trimmed names and normalised frequency codes (D, W, M, Q)."""
    return catalog.select(F.col("code"), F.trim("name").alias("name"),
                          clean_code("frequency").alias("frequency"), F.col("non_stationary"))


def catalog_series(latest: DataFrame, catalog: DataFrame, max_catalog_rows: int = 2_000_000) -> DataFrame:
    """Keep catalogued series (exact code match) and attach name, frequency and flag."""
    cat = sized_broadcast(catalog_view(catalog).withColumnRenamed("code", "series_id"), max_catalog_rows)
    return (latest.join(cat, "series_id", "inner")
            .select("series_id", "obs_date", "value", "name", "frequency", "non_stationary"))


def catalogued_codes(catalog: DataFrame, frequency: str | None = None) -> DataFrame:
    cat = catalog_view(catalog)
    if frequency is not None:
        cat = cat.where(F.col("frequency") == frequency)
    return cat.select(F.col("code").alias("series_id"))


def split_by_catalog(releases: DataFrame, catalog: DataFrame, max_catalog_rows: int = 2_000_000):
    """(good, quarantine): rows whose series_id is exactly a catalog code, and the rest with a reason."""
    codes = sized_broadcast(catalog.select(F.col("code").alias("series_id")).distinct(), max_catalog_rows)
    good = releases.join(codes, "series_id", "left_semi")
    bad = (releases.join(codes, "series_id", "left_anti")
           .withColumn("reason", F.lit("series_id not in catalog")))
    return good, bad


def ingest_releases(releases: DataFrame, catalog: DataFrame, out_path: str, quarantine_path: str):
    """Validate landed releases, quarantine uncatalogued rows, write clean rows by series.

    Exact copies collapse to one row per (series_id, obs_date, vintage). The
    clean table is written partitioned by series_id, the quarantine table as
    distinct raw rows with their reason. Returns (clean, quarantine) as read back.
    """
    good, bad = split_by_catalog(releases, catalog)
    clean = (good.withColumn("value", nan_to_null("value"))
             .dropDuplicates(["series_id", "obs_date", "vintage"]))
    # Ranges cut a hot series into as many files as it needs, and leave most others in one.
    (clean.repartitionByRange("series_id", "obs_date").write.mode("errorifexists")
     .partitionBy("series_id").parquet(out_path))
    bad.dropDuplicates().write.mode("errorifexists").parquet(quarantine_path)
    return clean, bad.dropDuplicates()
