"""Small helpers that several operators use: content keys and tables written between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.session import fresh_path


def text_key(text: Column | str) -> Column:
    """128 bits of the text's SHA-256: equal for equal texts, NULL counting as an empty one.

    Rows are joined by this key instead of their identifiers, which may be NULL or repeat.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


#: Shuffle files go as soon as a write ends, not when the session happens to collect garbage. Spark finds them
#: only under writes that are not planned as a step of their own.
_TIDY = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.optimizer.plannedWrite.enabled": "false"}


def written(df: DataFrame, name: str) -> DataFrame:
    """The table, written to a new folder below ``spark.checkpoint.dir`` and read back.

    What follows starts from files that all executors share, so a lost executor costs no earlier step, and
    several readers don't repeat the work. The step's shuffle files are removed from the executors' disks.
    """
    path, conf = fresh_path(df.sparkSession, name), df.sparkSession.conf
    before = {key: conf.get(key) for key in _TIDY}
    try:
        for key, value in _TIDY.items():
            conf.set(key, value)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)
