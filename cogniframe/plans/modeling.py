"""Model evaluation jobs over the mean and median score tables.

Cross-validation follows one plan for every model: stratified folds, then
one grouped aggregate that fits median imputation and standard scaling for
every split on its training rows only.  All splits of a model are then fitted
in one go; only boosting with deeper trees is fitted split by split, from a
small thread pool so that independent fits share the cluster.
Predictions are written below the job folder; fold scores, leaderboards and
comparisons are aggregates over those stored predictions.
"""

from __future__ import annotations

import concurrent.futures as cf
import os
import threading
from functools import cached_property, reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogniframe.operators import boosting, evaluation, folds, forests, linear, masks, models, platt, prepare, shared_neighbours
from cogniframe.operators.models import DEFAULT_MODELS, ModelSpec
from cogniframe.operators.sheets import SHEET
from cogniframe.plans.etl import ReportFrames
from cogniframe.preset import DEFAULT_SEED, FOLD_METRICS
from cogniframe.session import job_dir, materialize

SPLIT = ["repeat", "fold"]


def score_rows(table: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Labelled rows of a score table: sheet key, integer ``label`` and the predictors."""
    cols = cols or prepare.PREDICTORS
    return prepare.labelled(table).select(*SHEET, F.col("dc").cast("int").alias("label"), *cols)


def assign_folds(rows: DataFrame, k: int = 5, repeats: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    return folds.stratified_folds(rows, SHEET, "label", k, repeats, seed)


class Splits:
    """Preprocessed training and test rows of every split, each stored once, on first use.

    ``train`` lists each row under every split ``(repeat, fold)`` whose
    training set holds it, with balanced class weights of that split;
    ``test`` lists each row under its own fold.  Both carry ``x``, the
    imputed (and scaled) predictors fitted on the split's training rows.
    ``masked`` holds each row once with its folds, for fits that take a split
    as a mask over the rows, and ``fitted`` the preprocessing of every split.
    """

    def __init__(self, rows: DataFrame, fold_table: DataFrame, output_dir: str, cols: list[str] | None = None, scale: bool = True):
        self.cols, self.scaled, self._source, self._output = cols or prepare.PREDICTORS, scale, (rows, fold_table), output_dir
        self._lock = threading.RLock()  # models fitted side by side share the stored tables
        # A small table may come in one piece, but lists each row once for every split.
        parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._members = prepare.split_rows(fold_table.select(*SHEET, *SPLIT).repartition(parts, *SHEET), rows)
        self.fitted = materialize(prepare.fit_preprocessing(self._members[0], self.cols, SPLIT), "preprocessing")

    def _store(self, members: DataFrame, name: str, weighted: bool) -> DataFrame:
        ready = prepare.apply_preprocessing(members, self.fitted, self.cols, SPLIT, self.scaled)
        ready = ready.select(*SPLIT, *SHEET, "label", F.array(*self.cols).alias("x"))
        ready = prepare.balanced_weights(ready, "label", SPLIT) if weighted else ready
        ready.write.mode("overwrite").partitionBy(*SPLIT).parquet(f"{self._output}/{name}")
        return members.sparkSession.read.parquet(f"{self._output}/{name}")

    @property
    def train(self) -> DataFrame:
        with self._lock:
            return self._train

    @property
    def test(self) -> DataFrame:
        with self._lock:
            return self._test

    @property
    def masked(self) -> DataFrame:
        with self._lock:
            return self._masked

    @cached_property
    def _train(self) -> DataFrame:
        return self._store(self._members[0], "train", True)

    @cached_property
    def _test(self) -> DataFrame:
        return self._store(self._members[1], "test", False)

    @cached_property
    def splits(self) -> list[tuple[int, int]]:
        return sorted((r["repeat"], r["fold"]) for r in self.test.select(*SPLIT).distinct().collect())

    @cached_property
    def _masked(self) -> DataFrame:
        rows, fold_table = self._source
        dealt = F.sort_array(F.collect_list(F.struct("repeat", "fold")))
        dealt = fold_table.groupBy(*SHEET).agg(F.transform(dealt, lambda d: d["fold"]).alias("folds"))
        x = F.array(*[F.col(c).cast("double") for c in self.cols]).alias("x")
        return materialize(rows.join(dealt, SHEET).select(*SHEET, "label", "folds", x, F.xxhash64(*SHEET).alias("h")), "fold_masks")

    @property
    def scales(self) -> pd.DataFrame:
        """``fitted`` as a local table of one row per split, with zero deviations where predictors are not scaled."""
        table = self.fitted.toPandas()
        return table if self.scaled else table.assign(**{f"std_{c}": 0.0 for c in self.cols})

    def of(self, repeat: int, fold: int) -> tuple[DataFrame, DataFrame]:
        where = (F.col("repeat") == repeat) & (F.col("fold") == fold)
        return self.train.where(where), self.test.where(where)


def _store(on_train: DataFrame | None, on_test: DataFrame, path: str, keys: list[str]) -> None:
    out = on_test.withColumn("split", F.lit("test"))
    if on_train is not None:
        out = out.unionByName(on_train.withColumn("split", F.lit("train")), allowMissingColumns=True)
    out = out.select(*keys, *SHEET, "label", "split", "prediction", "probability")
    (out.write.partitionBy(*keys) if keys else out.write).mode("overwrite").parquet(path)


def _fit_split(spec: ModelSpec, splits: Splits, repeat: int, fold: int, path: str, seed: int, test_only: bool) -> None:
    train, test = splits.of(repeat, fold)
    cols = [*SHEET, "label", "x"]
    scored = models.fit_predict(spec, train, [test.select(*cols), *([] if test_only else [train.select(*cols)])], seed)
    _store(None if test_only else scored[1], scored[0], path, [])


def _knn_all(spec: ModelSpec, splits: Splits, path: str, test_only: bool) -> None:
    scored = shared_neighbours.knn_splits(splits.masked, splits.scales, splits.cols, SHEET, spec.params.get("k", 9), test_only)
    scored.write.partitionBy(*SPLIT).mode("overwrite").parquet(path)


def _masked_all(spec: ModelSpec, splits: Splits, path: str, seed: int, test_only: bool) -> None:
    p = spec.params
    fitted = splits.fitted.toPandas()  # one row per split
    rows = masks.deal_splits(splits.masked, len(fitted)).cache()  # every stage, level or pass reads all rows
    try:
        if spec.family in models.LINEAR_FAMILIES:
            model = linear.fit_linear(rows, splits.scales, splits.cols, spec.family, p.get("C", 1.0), p.get("gamma", "scale"), seed)
        elif spec.family == "random_forest":
            model = forests.grow_forests(rows, fitted, splits.cols, p["trees"], p["depth"], p["leaf"], p["split"], seed)
        else:
            model = boosting.boost_splits(rows, fitted, splits.cols, p["stages"], p["rate"], p["subsample"], seed)
        masks.predict_splits(rows, model, SHEET, test_only).write.partitionBy(*SPLIT).mode("overwrite").parquet(path)
    finally:
        rows.unpersist()


def _whole(spec: ModelSpec) -> bool:
    """Whether one job fits the model for all splits."""
    return spec.family != "gradient_boosting" or spec.params.get("depth", 1) == 1


def cross_validate(
    splits: Splits,
    specs: dict[str, ModelSpec],
    output_dir: str,
    seed: int = DEFAULT_SEED,
    workers: int | None = None,
    test_only: bool = False,
) -> DataFrame:
    """Fits every model on every split and returns all stored predictions, with ``test_only`` those of held-out rows.

    Columns: ``model, repeat, fold, workbook, sheet_name, label, split,
    prediction, probability``.
    """
    spark = splits.fitted.sparkSession
    root = f"{output_dir}/predictions"
    jobs = []
    # Whole-table jobs first: they run while the per-split fits fill the pool.
    for name, spec in specs.items():
        if _whole(spec):
            jobs.append((name, None, None))
        else:
            jobs += [(name, r, f) for r, f in splits.splits]
    workers = workers or min(8, max(1, (os.cpu_count() or 2)))

    def run(job):
        name, r, f = job
        spec = specs[name]
        path = f"{root}/model={name}"
        if r is not None:
            _fit_split(spec, splits, r, f, f"{path}/repeat={r}/fold={f}", seed, test_only)
        elif spec.family == "knn":
            _knn_all(spec, splits, path, test_only)
        else:
            _masked_all(spec, splits, path, seed, test_only)

    with cf.ThreadPoolExecutor(max_workers=workers) as pool:
        for fut in cf.as_completed([pool.submit(run, j) for j in jobs]):
            fut.result()
    preds = spark.read.option("basePath", root).parquet(root)
    return preds.select("model", F.col("repeat").cast("int"), F.col("fold").cast("int"), *SHEET, "label", "split", "prediction", "probability")


def fold_scores(preds: DataFrame, keys: list[str]) -> DataFrame:
    """The eight fold metrics of every split of the predictions, long: ``keys..., metric, value``."""
    counts = evaluation.confusion_counts(preds, keys)
    wide = evaluation.metrics_from_counts(counts, keys)
    return wide.select(*keys, F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in FOLD_METRICS])).alias("m")).select(
        *keys, "m.metric", "m.value"
    )


def _frames(spark: SparkSession, folder: str) -> ReportFrames:
    return ReportFrames.from_folder(spark, folder, stored=True)


def _mean_table(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(_frames(spark, folder).score_table("mean"), "mean_scores")


# Queries.


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted sheets in 5 stratified folds, repeated 20 times."""
    return assign_folds(score_rows(_mean_table(spark, folder)))


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Median-imputed, standardised predictors and label of every labelled sheet."""
    return prepare.design_matrix(_mean_table(spark, folder))


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class-balancing weight of every labelled sheet."""
    rows = score_rows(_mean_table(spark, folder))
    return prepare.balanced_weights(rows.select(*SHEET, "label")).select(*SHEET, "label", "weight")


def evaluate_models(
    tables: dict[str, DataFrame],
    specs: dict[str, ModelSpec],
    output_dir: str,
    k: int = 5,
    repeats: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validates every model on every table; writes and returns the long fold-score table.

    Both tables share the same folds, drawn from the first table's labelled sheets.
    """
    spark = next(iter(tables.values())).sparkSession
    first = score_rows(next(iter(tables.values())))
    fold_table = materialize(assign_folds(first.select(*SHEET, "label"), k, repeats, seed), "folds")

    def scores_of(dataset: str) -> DataFrame:
        splits = Splits(score_rows(tables[dataset]), fold_table, f"{output_dir}/{dataset}/splits")
        preds = cross_validate(splits, specs, f"{output_dir}/{dataset}", seed)
        return fold_scores(preds, ["model", "repeat", "fold", "split"]).withColumn("dataset", F.lit(dataset))

    # The tables are independent of each other: their fits share the cluster.
    with cf.ThreadPoolExecutor(max_workers=len(tables)) as pool:
        parts = list(pool.map(scores_of, tables))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    scores = scores.select("dataset", "model", "repeat", "fold", "split", "metric", "value")
    scores.write.mode("overwrite").parquet(f"{output_dir}/fold_scores")
    return spark.read.parquet(f"{output_dir}/fold_scores")


def cross_validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Eight metrics on train and test rows of every split, for six models and both score tables."""
    f = _frames(spark, folder)
    tables = materialize(f.score_tables, "score_tables")
    both = {v: tables.where(F.col("variant") == v).drop("variant") for v in ("mean", "median")}
    return evaluate_models(both, DEFAULT_MODELS, job_dir(spark, "cross_validate_models"))


def model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Fold scores, overfit gaps and dataset comparison written; the leaderboard returned."""
    out = job_dir(spark, "model_evaluation")
    f = _frames(spark, folder)
    tables = materialize(f.score_tables, "score_tables")
    both = {v: tables.where(F.col("variant") == v).drop("variant") for v in ("mean", "median")}
    scores = evaluate_models(both, DEFAULT_MODELS, out).withColumn("experiment_id", F.lit(1).cast("long"))
    scores = scores.withColumn("logged_at", F.current_timestamp())
    evaluation.overfit_gap(scores).write.mode("overwrite").parquet(f"{out}/overfit_gap")
    evaluation.compare_datasets(scores).write.mode("overwrite").parquet(f"{out}/compare_datasets")
    board = evaluation.leaderboard(scores).drop("experiment_id")
    board.write.mode("overwrite").parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/leaderboard")


def out_of_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions with probabilities of every labelled sheet, per model and repeat."""
    out = job_dir(spark, "out_of_fold_predictions")
    rows = score_rows(_mean_table(spark, folder))
    fold_table = materialize(assign_folds(rows.select(*SHEET, "label")), "folds")
    splits = Splits(rows, fold_table, f"{out}/splits")
    preds = cross_validate(splits, DEFAULT_MODELS, out, test_only=True)
    return preds.select("model", "repeat", *SHEET, "fold", "label", "prediction", "probability")


def leakage(filled: DataFrame, unfilled: DataFrame, specs: dict[str, ModelSpec], output_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Macro F1 of every model on two versions of the same score table, over one held-out prediction per sheet.

    Both versions use the same folds; ``inflation`` is what the first gains over the second.
    """
    tables = {"filled": score_rows(filled), "unfilled": score_rows(unfilled)}
    fold_table = materialize(assign_folds(tables["filled"].select(*SHEET, "label"), k, 1, seed), "folds")

    def macro_f1(name: str) -> DataFrame:
        splits = Splits(tables[name], fold_table, f"{output_dir}/{name}/splits")
        preds = cross_validate(splits, specs, f"{output_dir}/{name}", seed, test_only=True)
        return evaluation.fold_metrics(preds, ["model"]).select("model", "n", F.col("f1_macro").alias(f"f1_{name}"))

    with cf.ThreadPoolExecutor(max_workers=2) as pool:  # the two sets are independent of each other
        first, second = pool.map(macro_f1, tables)
    both = first.join(second.drop("n"), "model")
    return both.withColumn("inflation", F.col("f1_filled") - F.col("f1_unfilled"))


def label_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """How much each model's held-out score gains from filling missing ratings by diagnosis group."""
    f = _frames(spark, folder)
    filled, unfilled = materialize(f.score_table("mean"), "mean_scores"), materialize(f.unfilled_scores, "unfilled_scores")
    return leakage(filled, unfilled, DEFAULT_MODELS, job_dir(spark, "label_leakage"))


def calibrate(rows: DataFrame, fold_table: DataFrame, specs: dict[str, ModelSpec], cols: list[str] | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """(model, sheet, fold, label, probability) with Platt-scaled probabilities of support vector machines.

    ``fold_table`` gives each sheet one fold. For every pair of folds ``outer`` and ``inner`` a machine is fitted
    without both. Its margins on the inner fold train the sigmoids that serve the outer fold, and where
    both are the same fold, its margins there are what the sigmoids turn into probabilities.
    """
    cols, split = cols or prepare.PREDICTORS, ["outer", "inner"]
    numbers = F.array(*[F.lit(r[0]) for r in sorted(fold_table.select("fold").distinct().collect())])  # a handful
    pairs = fold_table.select(*SHEET, "fold").withColumn("outer", F.explode(numbers)).withColumn("inner", F.explode(numbers))
    fits = pairs.where("fold <> outer and fold <> inner").join(rows, SHEET)
    fitted = materialize(prepare.fit_preprocessing(fits, cols, split), "preprocessing")
    ready = lambda r: prepare.apply_preprocessing(r, fitted, cols, split).select(*split, *SHEET, "fold", "label", F.array(*cols).alias("x"))
    train = materialize(prepare.balanced_weights(ready(fits), "label", split), "calibration_train")
    scored = materialize(ready(pairs.where("fold = inner").join(rows, SHEET)), "calibration_rows")
    parts = []
    for name, spec in specs.items():
        (out,) = models.fit_predict_splits(spec, train, [scored], split, seed)
        # Probabilities are the softmax of margins that sum to 0, so centred logarithms are the margins.
        logs = F.transform("probability", lambda p: F.log(F.greatest(p, F.lit(1e-300))))
        centred = F.transform("_logs", lambda v: v - F.aggregate("_logs", F.lit(0.0), lambda a, b: a + b) / F.size("_logs"))
        margins = materialize(out.withColumn("_logs", logs).select(*split, *SHEET, "fold", "label", centred.alias("margins")), "margins")
        sigmoids = platt.fit_sigmoids(margins.where("inner <> outer"), ["outer"])
        done = platt.calibrated(margins.where("inner = outer"), sigmoids, ["outer"])
        parts.append(done.select(F.lit(name).alias("model"), *SHEET, "fold", "label", "probability"))
    return reduce(DataFrame.unionByName, parts)


def calibrate_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated class probabilities of every labelled sheet from both support vector machines, fitted without its fold."""
    rows = score_rows(_mean_table(spark, folder))
    fold_table = materialize(assign_folds(rows.select(*SHEET, "label"), repeats=1).select(*SHEET, "fold"), "folds")
    return calibrate(rows, fold_table, {name: DEFAULT_MODELS[name] for name in ("svm_linear", "svm_rbf")})


def knn_cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out 9-nearest-neighbour predictions with preprocessing fitted per training fold."""
    out = job_dir(spark, "knn_cross_validate")
    rows = score_rows(_mean_table(spark, folder))
    fold_table = materialize(assign_folds(rows.select(*SHEET, "label")), "folds")
    splits = Splits(rows, fold_table, f"{out}/splits")
    pred = shared_neighbours.knn_splits(splits.masked, splits.scales, splits.cols, SHEET, 9, test_only=True)
    return pred.select(*SHEET, "repeat", "fold", "label", "prediction")


def _forest_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled sheets with median-imputed, unscaled predictors and balanced weights."""
    rows = score_rows(_mean_table(spark, folder))
    fitted = prepare.fit_preprocessing(rows, prepare.PREDICTORS)
    filled = prepare.apply_preprocessing(rows, fitted, prepare.PREDICTORS, scale=False)
    x = filled.select(*SHEET, "label", *prepare.PREDICTORS, F.array(*prepare.PREDICTORS).alias("x"))
    return materialize(prepare.balanced_weights(x, "label"), "forest_inputs")


def _fit_default_forest(spark: SparkSession, folder: str):
    rows = _forest_inputs(spark, folder)
    return rows, models.fit_forest(DEFAULT_MODELS["random_forest"], rows)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each predictor in a balanced forest fitted on all labelled sheets."""
    _, forest = _fit_default_forest(spark, folder)
    imp = forest.featureImportances.toArray()
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], prepare.PREDICTORS[i]))
    rows = [(prepare.PREDICTORS[i], float(imp[i]), rank + 1) for rank, i in enumerate(order)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def tree_shap(spark: SparkSession, folder: str) -> DataFrame:
    """Attributions of each sheet's forest class probabilities to its predictors."""
    from cogniframe.operators import explain

    rows, forest = _fit_default_forest(spark, folder)
    trees = explain.forest_trees(forest, job_dir(spark, "tree_shap_model"))
    return explain.forest_shap(rows, SHEET, prepare.PREDICTORS, trees)


def shap_summary(spark: SparkSession, folder: str, target_class: int = 2) -> DataFrame:
    """Predictors ranked by mean absolute attribution for one class (dementia by default)."""
    from pyspark.sql.window import Window

    shap = materialize(tree_shap(spark, folder), "tree_shap")
    per = shap.where(F.col("class") == target_class).groupBy("class", "feature").agg(
        F.avg(F.abs("shap")).alias("mean_abs_shap"), F.avg("shap").alias("mean_shap")
    )
    # One row per predictor: the ranking window runs over that short list.
    w = Window.partitionBy("class").orderBy(F.col("mean_abs_shap").desc(), "feature")
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def batch_scoring(spark: SparkSession, folder: str, model: str = "random_forest") -> DataFrame:
    """Class probabilities and prediction for every accepted sheet from a model fitted on all of them.

    The fitted forest is saved below the checkpoint folder.
    """
    out = job_dir(spark, "batch_scoring")
    rows = score_rows(_mean_table(spark, folder))
    fitted = prepare.fit_preprocessing(rows, prepare.PREDICTORS)
    fitted.write.mode("overwrite").parquet(f"{out}/preprocessing")
    x = prepare.apply_preprocessing(rows, fitted, prepare.PREDICTORS).select(*SHEET, "label", F.array(*prepare.PREDICTORS).alias("x"))
    x = materialize(prepare.balanced_weights(x, "label"), "scoring_inputs")
    spec = DEFAULT_MODELS[model]
    if spec.family == "random_forest":
        forest = models.fit_forest(spec, x)
        forest.write().overwrite().save(f"{out}/model")
        scored = models._mllib_scores(forest, [x.select(*SHEET, "x")])[0]
    elif spec.family == "knn":
        one = x.withColumn("repeat", F.lit(0)).withColumn("fold", F.lit(0))
        scored = models.knn_predict(one, one.drop("weight"), SPLIT, SHEET, spec.params.get("k", 9))
    else:
        scored = models.fit_predict(spec, x, [x.select(*SHEET, "x")])[0]
    return scored.select(*SHEET, "prediction", "probability")


def pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Explained and cumulative variance of the standardised predictors' components."""
    from cogniframe.operators import explain

    dm = materialize(prepare.design_matrix(_mean_table(spark, folder)), "design_matrix")
    ratios, _ = explain.principal_components(dm, prepare.PREDICTORS)
    return explain.pca_variance(spark, ratios)


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet's scores on the first six components of the standardised predictors."""
    from cogniframe.operators import explain

    dm = materialize(prepare.design_matrix(_mean_table(spark, folder)), "design_matrix")
    _, comps = explain.principal_components(dm, prepare.PREDICTORS)
    return dm.select(*SHEET, "label", *explain.project(dm, prepare.PREDICTORS, comps, 6))


def pca_ablation(spark: SparkSession, folder: str, k: int = 5, repeats: int = 3, components: int = 6) -> DataFrame:
    """Linear SVM with and without a projection on the first components, fitted within each split."""
    from cogniframe.operators import explain

    out = job_dir(spark, "pca_ablation")
    rows = score_rows(_mean_table(spark, folder))
    fold_table = materialize(assign_folds(rows.select(*SHEET, "label"), k, repeats), "folds")
    splits = Splits(rows, fold_table, f"{out}/splits")
    spec = DEFAULT_MODELS["svm_linear"]
    cols = [*SPLIT, *SHEET, "label"]
    variants = {"plain": (splits.train, splits.test)}
    train, test = splits.train.select(*cols, "weight", "x"), splits.test.select(*cols, "x")
    fitted = materialize(explain.split_components(train, SPLIT, len(prepare.PREDICTORS), components), "components")
    variants["pca"] = tuple(materialize(explain.on_components(part, fitted, SPLIT), "pca_rows") for part in (train, test))
    parts = []
    for variant, (tr, te) in variants.items():
        on_tr, on_te = models.fit_predict_splits(spec, tr, [tr.select(*cols, "x"), te.select(*cols, "x")], SPLIT)
        preds = on_tr.withColumn("split", F.lit("train")).unionByName(on_te.withColumn("split", F.lit("test")))
        scores = fold_scores(preds, [*SPLIT, "split"]).where(F.col("metric").isin("f1_macro", "balanced_accuracy"))
        parts.append(scores.withColumn("variant", F.lit(variant)))
    allv = parts[0].unionByName(parts[1])
    allv.write.mode("overwrite").parquet(f"{out}/fold_scores")
    stored = spark.read.parquet(f"{out}/fold_scores")
    return stored.groupBy("variant", "split", "metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
