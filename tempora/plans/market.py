"""Jobs over market data: terminal history and bars built from trade prints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.operators import calendars as cal
from tempora.operators import evaluate as ev
from tempora.operators import signals as sg
from tempora.operators import stats as st
from tempora.plans import params
from tempora.sources import market as mk
from tempora.sources.tables import read_raw, read_table

T = ["ticker"]

# Parameters of the history extract: the fields and the date range (both ends
# included); the tickers are every listed instrument.
EXTRACT_FIELDS = ("close_px", "impl_vol_3m")
EXTRACT_START, EXTRACT_END = "2000-01-01", "2020-12-31"


def history(spark, base) -> DataFrame:
    return read_table(spark, base, "market_history")


def closes(spark, base, drop_null=False) -> DataFrame:
    return mk.field_series(history(spark, base), "close_px", drop_null)


def fill_calendar(spark, base):
    """Terminal history on every calendar day, carrying the latest earlier value."""
    h = history(spark, base).dropDuplicates(["ticker", "field", "ts"])
    return cal.fill_calendar(h, ["ticker", "field"], "ts", "value").select("ticker", "field", "ts", "value")


def history_extract(spark, base):
    """Every listed instrument's close and implied volatility, 2000 to 2020."""
    tickers = read_raw(spark, base, "instruments").select("ticker")
    return mk.history_extract(history(spark, base), tickers, list(EXTRACT_FIELDS), EXTRACT_START, EXTRACT_END)


def daily_bars(spark, base):
    return mk.daily_bars(read_table(spark, base, "price_prints")).select(
        "ticker", "ts", "open", "high", "low", "close", "volume", "n_prints")


def clean_bars(spark, base) -> DataFrame:
    return daily_bars(spark, base).na.drop(subset=["high", "low", "close"])


def true_range(spark, base):
    return sg.true_range(clean_bars(spark, base), T, "ts").select("ticker", "ts", "tr")


def average_true_range(spark, base):
    return sg.average_true_range(clean_bars(spark, base), T, "ts", span=15).select("ticker", "ts", "atr")


def _bands(spark, base):
    return sg.starc_bands(clean_bars(spark, base), T, "ts", span=5, k=1.05, atr_span=15)


def starc_bands(spark, base):
    return _bands(spark, base).select("ticker", "ts", "close", "mid", "upper", "lower", "width", "position")


def band_hit_rate(spark, base):
    return sg.band_hit_rate(_bands(spark, base), T)


def trend_signals(spark, base):
    return sg.trend_signals(clean_bars(spark, base), T, "ts").select(
        "ticker", "ts", "signal_30", "dist_30", "signal_50", "dist_50", "signal_200", "dist_200")


def latest_screen(spark, base):
    return sg.latest_screen(_bands(spark, base)).select("ticker", "ts", "close", "position", "rank")


def vol_spike_days(spark, base, field="varswap_12m", n=90, k=1.0):
    """Days a variance-swap level is strictly above its 90-row mean plus one deviation."""
    s = mk.field_series(history(spark, base), field, drop_null=True)
    return sg.volatility_spikes(s, T, "ts", "value", n, k).select("ticker", "ts", "value", "roll_mean", "roll_std")


def period_returns(spark, base):
    """Quarterly sum of daily simple returns of every ticker's closes."""
    return sg.period_returns(closes(spark, base), T, "ts", "value").select("ticker", "ts", "ret")


def daily_return_rows(spark, base) -> DataFrame:
    return sg.daily_returns(closes(spark, base), T, "ts", "value", "r").where(F.col("r").isNotNull())


def density_histogram(spark, base, bins=50):
    h = st.density_histogram(daily_return_rows(spark, base), T, "r", bins)
    return h.select("ticker", "bin", "bin_lo", "bin_hi", "count", "density")


def cutoff_backtest(spark, base, horizon=90, period=45, initial=270):
    """Naive forecasts of closes from cutoffs 45 days apart, scored 90 days ahead."""
    return ev.cutoff_backtest(closes(spark, base, drop_null=True), T, "ts", "value", horizon, period, initial)


def backtest_metrics(spark, base):
    return ev.backtest_metrics(cutoff_backtest(spark, base), T)


def spike_aftermath(spark, base, periods=(5, 20, 60)):
    """Returns of every ticker over the closes after each index's volatility spikes, beside those after any other day.

    A ticker's returns are paired with the spikes of the same day and summed per pair at once.
    """
    close = F.col("value")
    order = Window.partitionBy("ticker").orderBy("ts")
    later = {f"r{h}": F.when(close != 0, F.lead("value", h).over(order) / close - 1) for h in periods}
    returns = closes(spark, base, drop_null=True).withColumns(later)

    def by_period(rows, keys, **sums):
        """One row per key and period that has a return."""
        parts = [F.struct(F.lit(h).alias("h"), F.count(f"r{h}").alias("n"), *(make(F.col(f"r{h}")).alias(name) for name, make in sums.items()))
                 for h in periods]
        return rows.groupBy(*keys).agg(F.array(*parts).alias("_p")).select(*keys, F.inline("_p")).where("n > 0")

    any_day = by_period(returns, ["ticker"], mean_any=F.avg).withColumnRenamed("n", "n_days")
    spikes = vol_spike_days(spark, base).select(F.col("ticker").alias("signal"), "ts")
    share_up = lambda r: F.avg((r > 0).cast("double"))
    after = by_period(returns.join(spikes, "ts"), ["signal", "ticker"], mean_after=F.avg, share_up=share_up).withColumnRenamed("n", "n_spikes")
    return after.join(any_day, ["ticker", "h"]).select("signal", "ticker", "h", "n_spikes", "mean_after", "share_up", "n_days", "mean_any")
