"""Choice of a model from logged fold scores, and what its predictions are worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cogniframe.operators.running import running_totals
from cogniframe.operators.tails import student_two_sided
from cogniframe.preset import CLASSES

CANDIDATE = ["experiment_id", "dataset", "model"]
PERSON = ["experiment_id", "subject_id", "label"]


def select_model(scores: DataFrame, metric: str = "f1_macro", alpha: float = 0.05, overlap: float = 0.25, places: int = 9) -> DataFrame:
    """Every experiment's candidates with its best one marked, and which others are not reliably worse.

    ``scores`` are distinct, valid fold scores.  Candidates are the (dataset, model) pairs with test scores.  Each
    is compared with the chosen one on the folds that both have, by a t test whose variance is widened by
    ``overlap`` (test rows over training rows), because training sets of different folds share rows.
    """
    s = scores.where(F.col("metric") == metric)
    test = s.where(F.col("split") == "test").select(*CANDIDATE, "repeat", "fold", "value")
    means = s.groupBy(*CANDIDATE).agg(
        F.avg(F.when(F.col("split") == "test", F.col("value"))).alias("mean_f1"),
        F.avg(F.when(F.col("split") == "train", F.col("value"))).alias("_train"),
    )
    means = means.where(F.col("mean_f1").isNotNull()).withColumn("gap", F.col("_train") - F.col("mean_f1"))
    # The first of an experiment's candidates in this order is the chosen one.
    order = F.struct(-F.round("mean_f1", places), F.col("dataset"), F.col("model"))
    best = means.groupBy("experiment_id").agg(F.min(order).alias("_best"))
    best = best.select("experiment_id", F.col("_best.dataset").alias("_dataset"), F.col("_best.model").alias("_model"))
    chosen = (F.col("dataset") == F.col("_dataset")) & (F.col("model") == F.col("_model"))
    ranked = means.join(best, "experiment_id").withColumn("chosen", chosen)

    top = test.join(best, "experiment_id").where(chosen).select("experiment_id", "repeat", "fold", F.col("value").alias("_top"))
    d = F.round(F.col("_top") - F.col("value"), places)
    pairs = test.join(top, ["experiment_id", "repeat", "fold"]).select(*CANDIDATE, d.alias("d"))
    stats = pairs.groupBy(*CANDIDATE).agg(
        F.count("d").alias("_n"), F.avg("d").alias("_mean"), F.var_samp("d").alias("_var"), F.min("d").alias("_lo"), F.max("d").alias("_hi")
    )
    t = F.col("_mean") / F.sqrt((1 / F.col("_n") + overlap) * F.col("_var"))
    p = (
        F.when(F.col("_n") < 2, F.lit(None).cast("double"))
        .when(F.col("_lo") == F.col("_hi"), F.when(F.col("_lo") == 0, 1.0).otherwise(0.0))
        .otherwise(student_two_sided(t, F.col("_n") - 1))
    )
    other = lambda c: F.when(~F.col("chosen"), c)
    return ranked.join(stats.withColumn("_p", p), CANDIDATE, "left").select(
        *CANDIDATE,
        "mean_f1",
        "gap",
        "chosen",
        other(F.coalesce("_n", F.lit(0))).alias("n"),
        other(F.round("_p", 6)).alias("p_value"),
        other(F.col("_p") >= alpha).alias("comparable"),
    )


def _tenth(p: Column) -> Column:
    """The bin b of 0 to 9 with b/10 <= p < (b+1)/10; 1 belongs to bin 9."""
    return sum(((p >= F.lit(b / 10)).cast("int") for b in range(2, 10)), (p >= F.lit(0.1)).cast("int"))


def probability_reliability(preds: DataFrame) -> DataFrame:
    """Predicted probabilities against observed shares, in tenths, per experiment, model and class.

    ``preds`` are distinct, valid predictions.  ``calibration_error`` is the class's mean distance between the two.
    """
    keys = ["experiment_id", "model", "class"]
    each = preds.select("experiment_id", "model", "label", F.posexplode("probability").alias("class", "p"))
    bins = each.groupBy(*keys, _tenth(F.col("p")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_probability"),
        F.avg((F.col("label") == F.col("class")).cast("double")).alias("observed_share"),
    )
    # At most ten rows per class.
    w = Window.partitionBy(*keys)
    distance = F.col("n") * F.abs(F.col("mean_probability") - F.col("observed_share"))
    return bins.withColumn("calibration_error", F.sum(distance).over(w) / F.sum("n").over(w))


def doubtful_diagnoses(preds: DataFrame, classes: tuple[int, ...] = CLASSES) -> DataFrame:
    """People whose label most predictions contradict, most doubtful first within each experiment.

    ``preds`` are distinct, valid predictions of all models and repeats.  ``suggested`` is the most frequent other
    prediction, ties to the smallest class.
    """
    counts = [F.count_if(F.col("prediction") == c).alias(f"_n_{c}") for c in classes]
    people = preds.groupBy(*PERSON).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("wrong_share"),
        F.avg(F.try_element_at("probability", F.col("label") + 1)).alias("label_probability"),
        *counts,
    ).where(F.col("wrong_share") > 0.5)
    votes = [F.when(F.col("label") != c, F.struct(F.col(f"_n_{c}").alias("n"), F.lit(-c).alias("c"))) for c in classes]
    people = people.select(*PERSON, "n", "wrong_share", "label_probability", (-F.greatest(*votes)["c"]).cast("int").alias("suggested"))

    # An experiment can hold any number of people: rank within each share, then add the people with greater shares.
    level = ["experiment_id", "wrong_share", "_likely"]
    people = people.withColumn("_likely", F.round("label_probability", 9))
    shares = people.groupBy("experiment_id", "wrong_share").agg(F.count(F.lit(1)).alias("people"))
    above = running_totals(shares, ["experiment_id"], "wrong_share", ["people"], descending=True, inclusive=False)
    same = people.groupBy(*level).agg(F.count(F.lit(1)).alias("people"))
    before = running_totals(same, ["experiment_id", "wrong_share"], "_likely", ["people"], inclusive=False)
    offset = before.select(*level, F.col("cum_people").alias("_before")).join(
        above.select("experiment_id", "wrong_share", F.col("cum_people").alias("_above")), ["experiment_id", "wrong_share"]
    )
    w = Window.partitionBy(*level).orderBy("subject_id", "label")
    rank = F.col("_above") + F.col("_before") + F.row_number().over(w)
    return people.join(offset, level).select(*PERSON, "n", "wrong_share", "label_probability", "suggested", rank.cast("int").alias("rank"))
