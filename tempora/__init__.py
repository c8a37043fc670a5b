"""tempora: keyed time-series operators for macro and market data on Apache Spark.

Every operator is a function from DataFrame to DataFrame that names its key and
time columns, so one Spark plan handles any number of series at once.
"""

__version__ = "0.1.0"
