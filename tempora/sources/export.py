"""CSV export of series, one folder per series, published atomically through write-once pointer files."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

EXPORT_SCHEMA = StructType([StructField("obs_date", DateType()), StructField("value", DoubleType()),
                            StructField("series_id", StringType())])
_POINTERS = "_versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def export_series_csv(spark: SparkSession, df: DataFrame, out: str) -> str:
    """Write (series_id, obs_date, value) as CSV with a header, partitioned by series_id.

    Each run writes a new version folder below ``out``. After the write
    succeeds, a pointer file naming that folder is written under a hidden name
    and renamed into ``_versions/`` under a new name that sorts by time. No file
    is ever overwritten or removed, so a reader sees the previous or the new
    export, never a half-written one. Returns the version folder. Dates are
    written as YYYY-MM-DD, NULL values as empty fields; partition folder names
    escape '#', '%', '$' and blanks and read back unchanged. Ranges of series and
    dates share out the work, so most series are one file and hot ones a few.
    """
    root = out.rstrip("/")
    version = f"{root}/v-{uuid.uuid4().hex}"
    (df.select("series_id", "obs_date", "value")
     .repartitionByRange("series_id", "obs_date")
     .write.mode("errorifexists").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .partitionBy("series_id").csv(version))
    fs, _, jvm = _fs(spark, root)
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root}/{_POINTERS}/.{name}")
    stream = fs.create(tmp, False)
    stream.write(bytearray(version.encode("utf-8")))
    stream.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{root}/{_POINTERS}/{name}")):
        raise RuntimeError(f"could not publish export {version}")
    return version


def current_export(spark: SparkSession, out: str) -> str:
    """The version folder named by the newest pointer file."""
    root = out.rstrip("/")
    fs, folder, _ = _fs(spark, f"{root}/{_POINTERS}")
    names = sorted(st.getPath().getName() for st in fs.listStatus(folder)
                   if not st.getPath().getName().startswith("."))
    if not names:
        raise FileNotFoundError(f"no export published under {root}")
    return spark.read.text(f"{root}/{_POINTERS}/{names[-1]}").first()[0].strip()


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with its declared schema (no inference of codes or dates)."""
    return (spark.read.schema(EXPORT_SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .csv(path).select("series_id", "obs_date", "value"))
