"""Classifier evaluation over logged fold scores and out-of-fold predictions.

The logs are long tables, so every report is a grouped aggregate over
``(experiment_id, model, ...)``.  Metrics come from confusion counts, which
one aggregate computes for every run, model, repeat and fold at once; ROC
curves and AUC work on counts per distinct score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cogniframe.operators.ranks import wilcoxon_signed_rank
from cogniframe.operators.running import running_totals
from cogniframe.preset import CLASS_SLUGS, CLASSES, FOLD_METRICS

SCORE_KEY = ["experiment_id", "dataset", "model", "repeat", "fold", "split", "metric"]
PREDICTION_KEY = ["experiment_id", "model", "repeat", "subject_id"]


# Fold scores.


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per fold score key (exact repeats collapse), null values dropped."""
    return (
        scores.where(F.col("value").isNotNull())
        .groupBy(*SCORE_KEY)
        .agg(F.max("value").alias("value"), F.max("logged_at").alias("logged_at"))
    )


def score_problem(metrics: tuple[str, ...] = FOLD_METRICS) -> Column:
    """Why a fold-score row is unusable, or null when it is fine."""
    v = F.col("value")
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when((v < 0) | (v > 1) | F.isnan(v), F.lit("value_out_of_range"))
        .when(~F.col("split").isin("train", "test"), F.lit("bad_split"))
        .when(~F.col("metric").isin(*metrics), F.lit("unknown_metric"))
    )


def score_quarantine(scores: DataFrame) -> DataFrame:
    """Distinct bad fold-score rows with their reason."""
    return scores.withColumn("reason", score_problem()).where(F.col("reason").isNotNull()).distinct()


def clean_scores(scores: DataFrame) -> DataFrame:
    """Distinct good fold scores with ``complete``: the run has every (repeat, fold) seen in its experiment."""
    good = distinct_scores(scores.where(score_problem().isNull()))
    seen = scores.groupBy("experiment_id").agg(F.count_distinct("repeat", "fold").alias("_splits"))
    group = ["experiment_id", "dataset", "model", "split", "metric"]
    have = good.groupBy(*group).agg(F.count_distinct("repeat", "fold").alias("_have"))
    return (
        good.join(have, group)
        .join(seen, "experiment_id")
        .select(*SCORE_KEY, "value", (F.col("_have") == F.col("_splits")).alias("complete"))
    )


def leaderboard(scores: DataFrame, split: str = "test", rank_metric: str = "f1_macro", places: int = 4) -> DataFrame:
    """Mean and population std of each metric per run, dataset and model, with the model's rank.

    Models are ranked within ``(experiment_id, dataset)`` by unrounded mean
    ``rank_metric``, descending, ties by model name.
    """
    s = distinct_scores(scores).where(F.col("split") == split)
    stats = s.groupBy("experiment_id", "dataset", "model", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("_mean"),
        F.stddev_pop("value").alias("_std"),
    )
    by_model = stats.where(F.col("metric") == rank_metric).select("experiment_id", "dataset", "model", F.col("_mean").alias("_key"))
    w = Window.partitionBy("experiment_id", "dataset").orderBy(F.col("_key").desc_nulls_last(), "model")
    ranked = by_model.withColumn("rank", F.row_number().over(w).cast("int")).drop("_key")
    return stats.join(ranked, ["experiment_id", "dataset", "model"], "left").select(
        "experiment_id",
        "dataset",
        "model",
        "metric",
        "n",
        F.round("_mean", places).alias("mean"),
        F.round("_std", places).alias("std"),
        "rank",
    )


def chart_scores(scores: DataFrame, split: str = "test") -> DataFrame:
    """Fold scores of the charted metrics of both score tables, with the names that charts show.

    Repeated rows count once and null values are dropped; a score needs no
    partner in the other table.
    """
    datasets = F.when(F.col("dataset") == "mean", "Media").when(F.col("dataset") == "median", "Mediana")
    metrics = F.when(F.col("metric") == "f1_macro", "F1 Macro").when(F.col("metric") == "balanced_accuracy", "Balanced Accuracy")
    kept = scores.where((F.col("split") == split) & datasets.isNotNull() & metrics.isNotNull())
    return distinct_scores(kept).select(
        "experiment_id", datasets.alias("dataset"), "model", metrics.alias("metric"), "repeat", "fold", "value"
    )


def overfit_gap(scores: DataFrame, metric: str = "f1_macro", warn: float = 0.15) -> DataFrame:
    """Mean train minus mean test score per run, dataset and model, flagged above ``warn``."""
    s = distinct_scores(scores).where(F.col("metric") == metric)
    per = s.groupBy("experiment_id", "dataset", "model").agg(
        F.avg(F.when(F.col("split") == "train", F.col("value"))).alias("train_mean"),
        F.avg(F.when(F.col("split") == "test", F.col("value"))).alias("test_mean"),
    ).where(F.col("train_mean").isNotNull() & F.col("test_mean").isNotNull())
    gap = F.col("train_mean") - F.col("test_mean")
    return per.select("experiment_id", "dataset", "model", "train_mean", "test_mean", gap.alias("gap"), (gap > warn).alias("overfit"))


def compare_datasets(
    scores: DataFrame,
    first: str = "mean",
    second: str = "median",
    metrics: tuple[str, ...] = ("f1_macro", "balanced_accuracy"),
    split: str = "test",
    alpha: float = 0.05,
) -> DataFrame:
    """Paired Wilcoxon comparison of two datasets' fold scores per run, model and metric.

    Pairs match on ``(experiment_id, model, metric, repeat, fold)``;
    unmatched folds are left out.  ``d = second - first``; the verdict names
    the better dataset when p < alpha, by the sign of the median difference.
    """
    s = distinct_scores(scores).where((F.col("split") == split) & F.col("metric").isin(*metrics))
    key = ["experiment_id", "model", "metric", "repeat", "fold"]
    a = s.where(F.col("dataset") == first).select(*key, F.col("value").alias("_a"))
    b = s.where(F.col("dataset") == second).select(*key, F.col("value").alias("_b"))
    pairs = a.join(b, key).withColumn("d", F.col("_b") - F.col("_a"))
    group = ["experiment_id", "model", "metric"]
    summary = pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("_a").alias(f"mean_of_{first}"),
        F.avg("_b").alias(f"mean_of_{second}"),
        F.avg("d").alias("mean_diff"),
        F.median("d").alias("median_diff"),
    )
    test = wilcoxon_signed_rank(pairs, group)
    verdict = (
        F.when((F.col("p_value") < alpha) & (F.col("median_diff") > 0), F.lit(second))
        .when((F.col("p_value") < alpha) & (F.col("median_diff") < 0), F.lit(first))
        .otherwise(F.lit("none"))
    )
    return summary.join(test, group).select(
        *group,
        "n_pairs",
        f"mean_of_{first}",
        f"mean_of_{second}",
        "mean_diff",
        "median_diff",
        "w",
        "p_value",
        verdict.alias("verdict"),
    )


# Out-of-fold predictions.


def distinct_predictions(preds: DataFrame) -> DataFrame:
    """One row per prediction key (exact repeats collapse)."""
    return preds.dropDuplicates(PREDICTION_KEY)


def prediction_problem(classes: tuple[int, ...] = CLASSES, n_folds: int = 5, tolerance: float = 0.01) -> Column:
    """Why a prediction row is unusable, or null when it is fine."""
    p = F.col("probability")
    bad_entry = F.exists(p, lambda x: x.isNull() | (x < 0) | (x > 1) | F.isnan(x))
    total = F.aggregate(p, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return (
        F.when(~F.col("label").isin(*classes), F.lit("bad_label"))
        .when(~F.col("prediction").isin(*classes), F.lit("bad_prediction"))
        .when((F.col("fold") < 0) | (F.col("fold") >= n_folds), F.lit("bad_fold"))
        .when(p.isNull(), F.lit("missing_probability"))
        .when(F.size(p) != len(classes), F.lit("bad_probability_length"))
        .when(bad_entry, F.lit("probability_out_of_range"))
        .when(F.abs(total - 1) > tolerance, F.lit("probability_sum"))
    )


def prediction_quarantine(preds: DataFrame) -> DataFrame:
    """Distinct bad prediction rows with their reason."""
    return distinct_predictions(preds).withColumn("reason", prediction_problem()).where(F.col("reason").isNotNull())


def good_predictions(preds: DataFrame) -> DataFrame:
    """Distinct good predictions with all their columns."""
    return distinct_predictions(preds).where(prediction_problem().isNull())


def clean_predictions(preds: DataFrame) -> DataFrame:
    """Distinct good predictions, with whether the prediction is a most probable class."""
    good = good_predictions(preds)
    p = F.col("probability")
    agrees = F.try_element_at(p, F.col("prediction") + 1) == F.array_max(p)
    return good.select(*PREDICTION_KEY[:3], "fold", "subject_id", "label", "prediction", agrees.alias("argmax_agrees"))


def confusion_matrix(preds: DataFrame, keys: list[str] | None = None, classes: tuple[int, ...] = CLASSES) -> DataFrame:
    """Actual by predicted counts per key, over every pair of classes (zeros included)."""
    keys = keys or ["experiment_id", "model", "repeat"]
    counts = preds.groupBy(*keys).agg(
        *[
            F.count_if((F.col("label") == a) & (F.col("prediction") == p)).alias(f"c_{a}_{p}")
            for a in classes
            for p in classes
        ]
    )
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c_{a}_{p}").alias("n"))
                for a in classes
                for p in classes
            ]
        )
    )
    return counts.select(*keys, cells.alias("c")).select(*keys, "c.actual", "c.predicted", "c.n")


def metric_columns(tp: dict, t: dict, p: dict, n: Column, classes: tuple[int, ...] = CLASSES) -> dict[str, Column]:
    """Sensitivity, specificity, macro F1, balanced accuracy and Matthews correlation from counts.

    ``tp``, ``t`` and ``p`` map a class to its true positives, true count and
    predicted count.  Undefined per-class rates are 0.  Macro F1 averages over
    classes seen in labels or predictions, balanced accuracy over classes seen
    in labels.
    """
    out = {}
    sens, f1_terms, seen_any, recall_terms, seen_true = {}, [], [], [], []
    for c in classes:
        fp, fn = p[c] - tp[c], t[c] - tp[c]
        tn = n - t[c] - p[c] + tp[c]
        sens[c] = F.coalesce(F.try_divide(tp[c], tp[c] + fn), F.lit(0.0))
        out[f"sens_{CLASS_SLUGS[c]}"] = sens[c]
        out[f"spec_{CLASS_SLUGS[c]}"] = F.coalesce(F.try_divide(tn, tn + fp), F.lit(0.0))
        present = (t[c] + p[c]) > 0
        f1_terms.append(F.when(present, 2.0 * tp[c] / (2 * tp[c] + fp + fn)).otherwise(F.lit(0.0)))
        seen_any.append(present.cast("int"))
        recall_terms.append(F.when(t[c] > 0, sens[c]).otherwise(F.lit(0.0)))
        seen_true.append((t[c] > 0).cast("int"))
    out["f1_macro"] = F.try_divide(sum(f1_terms[1:], f1_terms[0]), sum(seen_any[1:], seen_any[0]))
    out["balanced_accuracy"] = F.try_divide(sum(recall_terms[1:], recall_terms[0]), sum(seen_true[1:], seen_true[0]))
    s = n.cast("double")
    correct = sum((tp[c] for c in classes[1:]), tp[classes[0]])
    sum_pt = sum((p[c] * t[c] for c in classes[1:]), p[classes[0]] * t[classes[0]])
    sum_pp = sum((p[c] * p[c] for c in classes[1:]), p[classes[0]] * p[classes[0]])
    sum_tt = sum((t[c] * t[c] for c in classes[1:]), t[classes[0]] * t[classes[0]])
    den = F.sqrt((s * s - sum_pp) * (s * s - sum_tt))
    out["mcc"] = F.when(den > 0, (correct * s - sum_pt) / den).otherwise(F.lit(0.0))
    return out


def confusion_counts(preds: DataFrame, keys: list[str], classes: tuple[int, ...] = CLASSES) -> DataFrame:
    """Per key: ``n`` and, per class, true positives, true count and predicted count."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in classes:
        aggs += [
            F.count_if((F.col("label") == c) & (F.col("prediction") == c)).cast("double").alias(f"tp_{c}"),
            F.count_if(F.col("label") == c).cast("double").alias(f"t_{c}"),
            F.count_if(F.col("prediction") == c).cast("double").alias(f"p_{c}"),
        ]
    return preds.groupBy(*keys).agg(*aggs)


def metrics_from_counts(counts: DataFrame, keys: list[str], classes: tuple[int, ...] = CLASSES) -> DataFrame:
    cols = metric_columns(
        {c: F.col(f"tp_{c}") for c in classes},
        {c: F.col(f"t_{c}") for c in classes},
        {c: F.col(f"p_{c}") for c in classes},
        F.col("n"),
        classes,
    )
    order = ["f1_macro", "balanced_accuracy", "mcc"] + [f"sens_{CLASS_SLUGS[c]}" for c in classes] + [
        f"spec_{CLASS_SLUGS[c]}" for c in classes
    ]
    return counts.select(*keys, "n", *[cols[k].cast("double").alias(k) for k in order])


def fold_metrics(preds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Macro F1, balanced accuracy, Matthews correlation and per-class rates per held-out fold."""
    keys = keys or ["experiment_id", "model", "repeat", "fold"]
    return metrics_from_counts(confusion_counts(preds, keys), keys)


def _score_counts(preds: DataFrame, keys: list[str], classes: tuple[int, ...]) -> DataFrame:
    per_class = preds.where(F.col("probability").isNotNull()).select(
        *keys,
        "label",
        F.explode(F.array(*[F.struct(F.lit(c).alias("class"), F.try_element_at("probability", F.lit(c + 1)).alias("score")) for c in classes])).alias("e"),
    )
    return (
        per_class.select(*keys, "e.class", "e.score", (F.col("label") == F.col("e.class")).alias("pos"))
        .where(F.col("score").isNotNull())
        .groupBy(*keys, "class", "score")
        .agg(F.count_if("pos").alias("n_pos"), F.count_if(~F.col("pos")).alias("n_neg"))
    )


def roc_curve(preds: DataFrame, keys: list[str] | None = None, classes: tuple[int, ...] = CLASSES) -> DataFrame:
    """One-vs-rest ROC points per key and class: one per distinct score plus the origin.

    Counts above each threshold are running totals in descending score order.
    """
    keys = keys or ["experiment_id", "model", "repeat"]
    counts = _score_counts(preds, keys, classes)
    part = [*keys, "class"]
    pts = running_totals(counts, part, "score", ["n_pos", "n_neg"], descending=True).select(
        *part,
        F.col("score").alias("threshold"),
        F.col("cum_n_pos").alias("_tp"),
        F.col("cum_n_neg").alias("_fp"),
        F.col("total_n_pos").alias("_P"),
        F.col("total_n_neg").alias("_N"),
    )
    curve = pts.select(
        *part,
        "threshold",
        F.try_divide(F.col("_fp"), F.col("_N").cast("double")).alias("fpr"),
        F.try_divide(F.col("_tp"), F.col("_P").cast("double")).alias("tpr"),
    )
    origin = counts.select(*part).distinct().select(
        *part, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(curve).select(*keys, F.col("class").cast("int").alias("class"), "threshold", "fpr", "tpr")


def roc_auc(preds: DataFrame, keys: list[str] | None = None, classes: tuple[int, ...] = CLASSES) -> DataFrame:
    """Area under each one-vs-rest ROC curve, plus a row with class null holding their mean.

    The area equals the chance that a random positive outscores a random
    negative, ties counting half, computed from counts per distinct score.
    """
    keys = keys or ["experiment_id", "model", "repeat"]
    counts = _score_counts(preds, keys, classes)
    part = [*keys, "class"]
    below = running_totals(counts, part, "score", ["n_neg"], inclusive=False).withColumnRenamed("cum_n_neg", "_neg_below")
    per = below.groupBy(*part).agg(
        F.sum(F.col("n_pos") * (F.col("_neg_below") + F.col("n_neg") / 2.0)).alias("_u"),
        F.sum("n_pos").alias("_P"),
        F.sum("n_neg").alias("_N"),
    )
    auc = per.select(
        *keys,
        F.col("class").cast("int").alias("class"),
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_u") / (F.col("_P") * F.col("_N"))).alias("auc"),
    )
    mean = auc.groupBy(*keys).agg(F.avg("auc").alias("auc")).select(*keys, F.lit(None).cast("int").alias("class"), "auc")
    return auc.unionByName(mean)
