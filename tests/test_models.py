"""Model jobs: the feature table against SQL, and the laws of the fitted booster."""

from __future__ import annotations

from pyspark.sql import functions as F

from tempora.plans import recession
from tempora.plans.recession_sql import RECESSION_FEATURES_SQL
from tests.oracle import assert_same, run_sql


def test_recession_features_match_sql(spark, data_dir):
    base = data_dir / "sf0.01"
    n = assert_same(recession.recession_features(spark, str(base)), run_sql(base, RECESSION_FEATURES_SQL), ["ts"])
    assert n > 0


def test_booster_laws(spark, data_dir):
    base = str(data_dir / "sf0.01")
    feats = recession.recession_features(spark, base)
    n = feats.count()
    probs = recession.recession_probability(spark, base)
    assert probs.count() == n - int(n * 0.6)
    assert probs.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    metrics = recession.classification_metrics(spark, base).first()
    curve = recession.boosting_curve(spark, base).orderBy("round").collect()
    assert len(curve) == 100
    assert abs(curve[-1]["valid_loss"] - metrics["log_loss"]) < 1e-9
    same = recession.model_persistence(spark, base)
    assert same.where(F.col("before") != F.col("after")).count() == 0
    top = recession.feature_importance(spark, base).collect()
    assert 0 < len(top) <= 10 and [r["rank"] for r in top] == list(range(1, len(top) + 1))
    nodes = recession.model_structure(spark, base)
    assert nodes.select("tree").distinct().count() == 100
    by_split = recession.feature_importance(spark, base, kind="split").orderBy("rank").collect()
    shares = [r["importance"] for r in by_split]
    assert 0 < len(by_split) <= 10 and [r["rank"] for r in by_split] == list(range(1, len(by_split) + 1))
    assert all(a >= b > 0 for a, b in zip(shares, shares[1:])) and sum(shares) <= 1.0 + 1e-12
    counts = {r["feature"]: r["count"] for r in nodes.where(F.col("feature").isNotNull()).groupBy("feature").count()
              .collect()}
    want = sorted(((f, c / sum(counts.values())) for f, c in counts.items()), key=lambda t: (-t[1], t[0]))[:10]
    assert [r["feature"] for r in by_split] == [f for f, _ in want]
    assert all(abs(r["importance"] - v) < 1e-12 for r, (_, v) in zip(by_split, want))
