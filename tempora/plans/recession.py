"""Recession classifier: labelled rate-change features, a boosted-tree model and its diagnostics.

The three busiest catalogued series stand in for the overnight, bill and
bond rates. They are put on one business-day calendar, forward filled, turned
from percent to fraction, joined by the spread of the last over the second, and
differenced over 5 to 125 rows: 100 feature columns labelled 1 inside any
dated contraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.operators import calendars as cal
from tempora.operators import evaluate as ev
from tempora.operators import models as md
from tempora.operators.joins import label_intervals
from tempora.operators.reshape import to_long, top_k, wide_panel
from tempora.operators.windows import difference_grid
from tempora.plans import params, series
from tempora.session import ensure_checkpoint_dir, fresh_path
from tempora.sources.tables import read_raw, table_stamp

RATE_NAMES = ["rate_1", "rate_2", "rate_3"]
FEATURE_SERIES = RATE_NAMES + ["spread"]
LAGS = list(range(5, 130, 5))
FEATURES = [f"{s}_d{k}" for s in FEATURE_SERIES for k in LAGS]
TRAIN_FRACTION = 0.6


def rate_codes(spark, base) -> list[str]:
    return params.ranked_codes(spark, base, None, 3)


def rates_panel(spark, base) -> DataFrame:
    """Long (ts, name, value): the three rates as fractions on every date that any of them is observed."""
    codes = rate_codes(spark, base)
    names = dict(zip(codes, RATE_NAMES))
    obs = series.latest(spark, base).where(F.col("series_id").isin(codes)).withColumnRenamed("obs_date", "ts")
    named = obs.withColumn("name", F.element_at(F.create_map(*[x for c in codes for x in (F.lit(c), F.lit(names[c]))]), F.col("series_id")))
    cells = to_long(wide_panel(named, "name", "ts", "value", RATE_NAMES[:len(codes)]), "ts", "values", "name", "value")
    return cal.forward_fill(cells, ["name"], "ts", ["value"]).withColumn("value", F.col("value") / 100.0)


def recession_features(spark, base) -> DataFrame:
    """(ts, recession, 100 change columns) on complete rows only.

    The spread is the bond rate minus the bill rate (rate_3 minus rate_2), both on the same panel dates, so its
    change over k rows is the difference of the two rates' changes: those
    columns are derived after the pivot rather than from a fourth series.
    """
    panel = rates_panel(spark, base)
    diffs = difference_grid(panel, ["name"], "ts", ["value"], LAGS, name="d{k}").select(
        "ts", "name", *[f"d{k}" for k in LAGS])
    wide = diffs.groupBy("ts").pivot("name", RATE_NAMES).agg(*[F.first(f"d{k}").alias(f"d{k}") for k in LAGS])
    wide = wide.withColumns({f"spread_d{k}": F.col(f"rate_3_d{k}") - F.col(f"rate_2_d{k}") for k in LAGS})
    dates = wide.select("ts")
    labels = label_intervals(dates, read_raw(spark, base, "recession_intervals"), "ts", "recession")
    return (wide.join(labels, "ts").select("ts", F.col("recession").cast("int").alias("recession"), *FEATURES)
            .na.drop())


_FITTED: dict[tuple[str, ...], str] = {}


def fitted_model(spark, base):
    """(model, test rows with features, model path). The model is fitted once per session and base,
    saved to the shared checkpoint folder, and reloaded from there afterwards. Its ten most important features
    are written beside it."""
    from pyspark.ml.classification import GBTClassificationModel
    ensure_checkpoint_dir(spark)
    feats = md.split_by_time(recession_features(spark, base), "ts", TRAIN_FRACTION)
    # Cut the lineage before boosting, which scans the training rows once per round.
    feats = md.assemble(feats, FEATURES).checkpoint()
    test = feats.where(F.col("split") == "test")
    key = (spark.sparkContext.applicationId, str(base), *(table_stamp(spark, base, t) for t in ("releases", "series_catalog", "recession_intervals")))
    if key in _FITTED:
        return GBTClassificationModel.load(_FITTED[key]), test, _FITTED[key]
    model = md.boosted_classifier("recession").fit(feats.where(F.col("split") == "train"))
    path = fresh_path(spark, "recession_model")
    model.write().save(path)
    top = spark.createDataFrame(md.top_features(model.featureImportances, FEATURES, 10), "feature string, importance double, rank int")
    top.coalesce(1).write.parquet(path + "_top_features")
    _FITTED[key] = path
    return model, test, path


def recession_probability(spark, base):
    """Probability of recession on each day after the first 60% of feature rows."""
    model, test, _ = fitted_model(spark, base)
    return md.probability_of_one(model.transform(test)).select("ts", "recession", "probability")


def classification_metrics(spark, base):
    return ev.classification_metrics(recession_probability(spark, base), "recession", "probability", 0.5)


def boosting_curve(spark, base):
    model, test, _ = fitted_model(spark, base)
    losses = md.boosting_curve(model, test)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "round int, valid_loss double")


def feature_importance(spark, base, kind: str = "impurity"):
    """Top ten features of the recession booster by impurity importance (or split counts)."""
    model, _, path = fitted_model(spark, base)
    if kind == "split":
        nodes = spark.read.parquet(path + "/data")
        imp = md.split_counts(nodes, FEATURES)
        total = imp.agg(F.sum("importance")).first()[0] or 1.0
        shares = imp.withColumn("importance", F.col("importance") / F.lit(float(total)))
        return top_k(shares, "importance", "feature", 10).select("feature", "importance", "rank")
    else:
        ranked = md.top_features(model.featureImportances, FEATURES, 10)
    return spark.createDataFrame(ranked, "feature string, importance double, rank int")


def model_persistence(spark, base):
    """Scores of the fitted model and of a copy saved to a fresh folder and loaded back, per test row."""
    from pyspark.ml.classification import GBTClassificationModel
    model, test, _ = fitted_model(spark, base)
    path = fresh_path(spark, "recession_model_copy")
    model.write().save(path)
    reloaded = GBTClassificationModel.load(path)
    before = md.probability_of_one(model.transform(test), "before").select("ts", "before")
    after = md.probability_of_one(reloaded.transform(test), "after").select("ts", "after")
    return before.join(after, "ts")


def model_structure(spark, base):
    """Every node of every tree of the saved booster: split feature, threshold, children, leaf value."""
    _, _, path = fitted_model(spark, base)
    nodes = spark.read.parquet(path + "/data")
    weights = spark.read.parquet(path + "/treesMetadata").select(F.col("_1").alias("treeID"), F.col("_3").alias("weights"))
    names = F.array(*[F.lit(n) for n in FEATURES])
    idx = F.col("nodeData.split.featureIndex")
    leaf = F.col("nodeData.leftChild") < 0
    return (nodes.join(weights, "treeID")
            .select(F.col("treeID").cast("int").alias("tree"), F.col("weights").alias("tree_weight"),
                    F.col("nodeData.id").alias("node"),
                    F.when(~leaf, F.element_at(names, idx + 1)).alias("feature"),
                    F.when(~leaf, F.element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), 1)).alias("threshold"),
                    F.when(~leaf, F.col("nodeData.leftChild")).alias("left"),
                    F.when(~leaf, F.col("nodeData.rightChild")).alias("right"),
                    F.when(leaf, F.col("nodeData.prediction")).alias("leaf_value"),
                    F.col("nodeData.gain").alias("gain")))
