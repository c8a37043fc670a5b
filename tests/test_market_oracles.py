"""Market and regime jobs against their SQL statements, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from tempora.plans import market, regimes
from tempora.plans import market_sql as m
from tempora.plans import regimes_sql as r
from tests.oracle import assert_same, run_sql

CASES = {
    "daily_bars": (market.daily_bars, m.DAILY_BARS_SQL, ["ticker", "ts"]),
    "true_range": (market.true_range, m.TRUE_RANGE_SQL, ["ticker", "ts"]),
    "average_true_range": (market.average_true_range, m.AVERAGE_TRUE_RANGE_SQL, ["ticker", "ts"]),
    "starc_bands": (market.starc_bands, m.STARC_BANDS_SQL, ["ticker", "ts"]),
    "band_hit_rate": (market.band_hit_rate, m.BAND_HIT_RATE_SQL, ["ticker"]),
    "trend_signals": (market.trend_signals, m.TREND_SIGNALS_SQL, ["ticker", "ts"]),
    "latest_screen": (market.latest_screen, m.LATEST_SCREEN_SQL, ["ticker"]),
    "fill_calendar": (market.fill_calendar, m.FILL_CALENDAR_SQL, ["ticker", "field", "ts"]),
    "history_extract": (market.history_extract, m.HISTORY_EXTRACT_SQL, ["ticker", "field", "ts"]),
    "vol_spike_days": (market.vol_spike_days, m.VOL_SPIKE_DAYS_SQL, ["ticker", "ts"]),
    "period_returns": (market.period_returns, m.PERIOD_RETURNS_SQL, ["ticker", "ts"]),
    "density_histogram": (market.density_histogram, m.DENSITY_HISTOGRAM_SQL, ["ticker", "bin"]),
    "cutoff_backtest": (market.cutoff_backtest, m.CUTOFF_BACKTEST_SQL, ["ticker", "cutoff", "ts"]),
    "backtest_metrics": (market.backtest_metrics, m.BACKTEST_METRICS_SQL, ["ticker", "horizon"]),
    "direction": (regimes.direction, r.DIRECTION_SQL, ["series_id", "ts"]),
    "classify_regime": (regimes.classify_regime, r.CLASSIFY_REGIME_SQL, ["ts"]),
    "signed_streak": (regimes.signed_streak, r.SIGNED_STREAK_SQL, ["ts"]),
    "reversal_alert": (regimes.reversal_alert, r.REVERSAL_ALERT_SQL, ["ts"]),
    "regime_returns": (regimes.regime_returns, r.REGIME_RETURNS_SQL, ["ticker", "regime"]),
    "asof_join": (regimes.asof_join, r.ASOF_JOIN_SQL, ["ticker", "ts"]),
    "regime_daily_distribution": (regimes.regime_daily_distribution, r.REGIME_DAILY_DISTRIBUTION_SQL,
                                  ["ticker", "regime", "bin"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, folder):
    fn, sql, keys = CASES[name]
    base = data_dir / folder
    n = assert_same(fn(spark, str(base)), run_sql(base, sql), keys, tol=1e-9)
    assert n > 0
