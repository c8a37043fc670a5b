"""Default parameters of the jobs, chosen from the data by fixed rules.

Codes differ between deployments, so jobs pick their series by rule (for
example: the catalogued quarterly series with the most observations). Only
these short code lists reach the Spark driver. Each rule has a SQL twin used
by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.sources.releases import latest_release
from tempora.sources.tables import read_raw, table_stamp

# Training cut used by the scaling jobs.
TRAIN_CUT = "2024-12-31"


_RANKS: dict[tuple, list[str]] = {}


def ranking(spark: SparkSession, base: str) -> DataFrame:
    """(series_id, freq, n): every catalogued series with releases and its count of distinct observation dates."""
    cat = read_raw(spark, base, "series_catalog").select(
        F.col("code").alias("series_id"), F.upper(F.trim("frequency")).alias("freq")).distinct()
    counts = (read_raw(spark, base, "releases").groupBy("series_id")
              .agg(F.countDistinct("obs_date").alias("n")))
    return cat.join(counts, "series_id")


def ranked_codes(spark: SparkSession, base: str, frequency: str | None, k: int | None) -> list[str]:
    """Catalogued codes of a frequency, by distinct observation dates (most first), then code.

    With ``k`` set, the ranking is cut by a take-ordered in Spark and only k codes
    reach the driver. Results are kept per session, state of the tables and arguments.
    """
    key = (spark.sparkContext.applicationId, str(base), frequency, k, table_stamp(spark, base, "releases"),
           table_stamp(spark, base, "series_catalog"))
    if key not in _RANKS:
        r = ranking(spark, base)
        if frequency is not None:
            r = r.where(F.col("freq") == frequency)
        r = r.groupBy("series_id").agg(F.max("n").alias("n")).orderBy(F.col("n").desc(), F.col("series_id"))
        if k is not None:
            r = r.limit(k)
        _RANKS[key] = [row["series_id"] for row in r.collect()]
    return list(_RANKS[key])


def ranked_sql(frequency: str | None, k: int | None) -> str:
    where = f"WHERE upper(trim(c.frequency)) = '{frequency}'" if frequency else ""
    limit = f"LIMIT {k}" if k else ""
    return (f"SELECT c.code AS series_id FROM (SELECT DISTINCT code, frequency FROM series_catalog) c "
            f"JOIN (SELECT series_id, count(DISTINCT obs_date) AS n FROM releases GROUP BY series_id) r "
            f"ON r.series_id = c.code {where} ORDER BY r.n DESC, c.code {limit}")


def growth_code(spark, base) -> str:
    """Growth series: the catalogued quarterly series with the most observations."""
    return ranked_codes(spark, base, "Q", 1)[0]


def inflation_code(spark, base) -> str:
    """Inflation series: the catalogued monthly series with the most observations."""
    return ranked_codes(spark, base, "M", 1)[0]


def busiest_code(spark, base) -> str:
    """The catalogued series with the most observation dates, of any frequency."""
    return ranked_codes(spark, base, None, 1)[0]


def monthly_codes(spark, base, k: int | None = None) -> list[str]:
    return ranked_codes(spark, base, "M", k)


def covering_codes(spark, base, target: str) -> list[str]:
    """Every catalogued monthly code with values from the target's first month to its last, in ranked order.

    Up to a quarter may be missing at the end, where publication lags differ.
    """
    key = (spark.sparkContext.applicationId, str(base), "covering", target, table_stamp(spark, base, "releases"),
           table_stamp(spark, base, "series_catalog"))
    if key not in _RANKS:
        codes = monthly_codes(spark, base)
        month = 12 * F.year("obs_date") + F.month("obs_date")
        known = latest_release(read_raw(spark, base, "releases")).where(F.col("series_id").isin([target, *codes]) & F.col("value").isNotNull())
        spans = {r["series_id"]: (r["first"], r["last"]) for r in
                 known.groupBy("series_id").agg(F.min(month).alias("first"), F.max(month).alias("last")).collect()}
        _RANKS[key] = [c for c in codes if {c, target} <= spans.keys() and spans[c][0] <= spans[target][0]
                       and spans[c][1] >= spans[target][1] - 3]
    return list(_RANKS[key])


GROWTH_CODE_SQL = f"({ranked_sql('Q', 1)})"
INFLATION_CODE_SQL = f"({ranked_sql('M', 1)})"
BUSIEST_CODE_SQL = f"({ranked_sql(None, 1)})"
TOP3_MONTHLY_SQL = ranked_sql("M", 3)
