"""Parameter search by cross-validated macro F1, plain and nested.

A grid is a list of ``(parameter, values)`` in listed order; candidates are
their product with the last parameter varying fastest, numbered from 0.

Candidates that must give the same model share one fit:

* ``svm_linear`` ignores ``gamma``; ``svm_rbf`` treats ``scale`` and
  ``auto`` alike (both are ``1 / d`` on standardised predictors).  Each
  remaining ``C`` (and ``gamma``) is fitted for every split at once, with
  each split's predictors in its own block of one sparse problem.
* ``random_forest`` fits the largest tree count per split and scores every
  smaller count from the first trees; MLlib trees have no minimum split
  size, so ``split`` does not change the fit.
* ``gradient_boosting`` fits the largest stage count per split and scores
  every smaller count from the first stages.

Tree fits run per split from a small thread pool so independent MLlib jobs
share the cluster.  Every fit writes its held-out predictions below the job
folder; scores are aggregates over the stored predictions.
"""

from __future__ import annotations

import concurrent.futures as cf
import itertools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cogniframe.operators import folds, models, prepare
from cogniframe.operators.models import ModelSpec
from cogniframe.operators.sheets import SHEET
from cogniframe.plans.modeling import SPLIT, Splits, _mean_table, fold_scores, score_rows
from cogniframe.preset import DEFAULT_SEED
from cogniframe.session import job_dir, materialize

# Parameter grids of the study, per model, in listed order.
GRIDS: dict[str, list[tuple[str, list]]] = {
    "svm_linear": [("C", [0.01, 0.1, 1, 10, 50]), ("gamma", ["scale", "auto", 0.01, 0.1, 1])],
    "svm_rbf": [("C", [0.01, 0.1, 1, 10, 50]), ("gamma", ["scale", "auto", 0.01, 0.1, 1])],
    "random_forest": [("depth", [2, 3, 4]), ("trees", [50, 100, 200]), ("leaf", [1, 2, 5]), ("split", [2, 5, 10])],
    "gradient_boosting": [
        ("stages", [50, 80, 100]),
        ("rate", [0.01, 0.05, 0.1]),
        ("depth", [2, 3]),
        ("leaf", [5, 8, 10]),
        ("subsample", [0.7, 0.8]),
    ],
}

# Forests and boosting take imputed, unscaled predictors; the SVMs take standardised ones.
SCALED = {"svm_linear": True, "svm_rbf": True, "logistic_regression": True, "random_forest": False, "gradient_boosting": False}
# Fixed settings of the tuned families besides the grid.
FIXED = {"gradient_boosting": {"features": "sqrt"}}


def candidates(grid: list[tuple[str, list]]) -> list[dict]:
    """Every combination of the grid, last parameter fastest."""
    names = [n for n, _ in grid]
    return [dict(zip(names, values)) for values in itertools.product(*[v for _, v in grid])]


def params_text(params: dict) -> str:
    return ", ".join(f"{k}={v}" for k, v in params.items())


def shared_fits(family: str, cands: list[dict], width: int) -> list[tuple[dict, list[tuple[int, int | None]]]]:
    """Groups candidates that one fit serves: ``[(fit params, [(candidate, prefix or None)])]``."""
    groups: dict[tuple, tuple[dict, list]] = {}
    for i, p in enumerate(cands):
        if family == "svm_linear":
            key, fit, prefix = (p["C"],), {"C": p["C"]}, None
        elif family == "svm_rbf":
            g = 1.0 / width if p.get("gamma", "scale") in ("scale", "auto") else float(p["gamma"])
            key, fit, prefix = (p["C"], g), {"C": p["C"], "gamma": g}, None
        elif family == "random_forest":
            key, prefix = (p["depth"], p["leaf"]), p["trees"]
            fit = {"depth": p["depth"], "leaf": p["leaf"]}
        elif family == "gradient_boosting":
            key, prefix = (p["rate"], p["depth"], p["leaf"], p["subsample"]), p["stages"]
            fit = {"rate": p["rate"], "depth": p["depth"], "leaf": p["leaf"], "subsample": p["subsample"]}
        else:
            key, fit, prefix = tuple(sorted(p.items())), dict(p), None
        groups.setdefault(key, (fit, []))[1].append((i, prefix))
    out = []
    for fit, members in groups.values():
        fit = {**fit, **FIXED.get(family, {})}
        prefixes = [n for _, n in members if n is not None]
        if prefixes:
            fit["trees" if family == "random_forest" else "stages"] = max(prefixes)
        out.append((fit, members))
    return out


def _candidate_frame(spark: SparkSession, grids: dict[str, list[tuple[str, list]]]) -> DataFrame:
    rows = [(m, i, params_text(p)) for m, g in grids.items() for i, p in enumerate(candidates(g))]
    return spark.createDataFrame(rows, "model string, candidate int, params string")


def search_predictions(
    rows: DataFrame,
    fold_table: DataFrame,
    grids: dict[str, list[tuple[str, list]]],
    output_dir: str,
    seed: int = DEFAULT_SEED,
    workers: int | None = None,
) -> DataFrame:
    """Held-out predictions of every candidate of every grid on every split of ``fold_table``.

    Columns: ``model, candidate, repeat, fold, <sheet key>, label, prediction``.
    """
    spark = rows.sparkSession
    width = len(prepare.PREDICTORS)
    split_sets: dict[bool, Splits] = {}
    for model in grids:
        scale = SCALED.get(model, True)
        if scale not in split_sets:
            split_sets[scale] = Splits(rows, fold_table, f"{output_dir}/splits_{'scaled' if scale else 'plain'}", scale=scale)
    root = f"{output_dir}/predictions"
    keep = [*SPLIT, *SHEET, "label"]
    jobs = []
    for model, grid in grids.items():
        splits = split_sets[SCALED.get(model, True)]
        for g, (fit, members) in enumerate(shared_fits(model, candidates(grid), width)):
            if model in models.LINEAR_FAMILIES:
                jobs.append((model, g, fit, members, splits, None))
            else:
                jobs += [(model, g, fit, members, splits, s) for s in splits.splits]

    def run(job):
        model, g, fit, members, splits, split = job
        spec = ModelSpec(model, fit)
        if split is None:
            (pred,) = models.fit_predict_splits(spec, splits.train, [splits.test.select(*keep, "x")], SPLIT, seed)
            cands = F.explode(F.array(*[F.lit(c) for c, _ in members])).alias("candidate")
            pred.select(cands, *keep, "prediction").write.mode("overwrite").parquet(f"{root}/model={model}/group={g}")
            return
        r, f = split
        train, test = splits.of(r, f)
        where = f"{output_dir}/models/{model}/{g}/{r}_{f}"
        ensembles, weights, kind = models.fit_tree_ensemble(spec, train, where, seed)
        pred = models.prefix_predict(test, keep, ensembles, weights, [n for _, n in members], kind)
        # Candidates of one fit differ in their prefix, or not at all.
        by_prefix = {n: [c for c, m in members if m == n] for _, n in members}
        lookup = spark.createDataFrame([(n, c) for n, cs in by_prefix.items() for c in cs], "trees int, candidate int")
        out = pred.join(F.broadcast(lookup), "trees").select("candidate", *keep, "prediction")
        out.write.mode("overwrite").parquet(f"{root}/model={model}/group={g}/split={r}_{f}")

    workers = workers or min(8, max(1, os.cpu_count() or 2))
    with cf.ThreadPoolExecutor(max_workers=workers) as pool:
        for fut in cf.as_completed([pool.submit(run, j) for j in jobs]):
            fut.result()
    parts = []
    for model in grids:
        base = f"{root}/model={model}"
        stored = spark.read.option("basePath", base).parquet(base)
        parts.append(stored.select(F.lit(model).alias("model"), F.col("candidate").cast("int"), *keep, "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeat", F.col("repeat").cast("int")).withColumn("fold", F.col("fold").cast("int"))


def candidate_scores(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and population std of macro F1 per ``keys`` (which include the candidate) over their splits."""
    split_keys = [*keys, *[c for c in SPLIT if c not in keys]]
    f1 = fold_scores(preds, split_keys).where(F.col("metric") == "f1_macro")
    return f1.groupBy(*keys).agg(F.avg("value").alias("mean_f1"), F.stddev_pop("value").alias("std_f1"))


def mark_best(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``best``: the highest mean F1 per ``keys``, ties to the first candidate."""
    # One row per candidate: the window runs over a grid's short list.
    w = Window.partitionBy(*keys).orderBy(F.col("mean_f1").desc_nulls_last(), "candidate")
    return scores.withColumn("best", F.row_number().over(w) == 1)


def _fit_params(model: str, params: dict) -> dict:
    """The model parameters of a candidate, as ``fit_predict`` takes them."""
    p = {k: v for k, v in params.items() if not (model == "svm_linear" and k == "gamma") and k != "split"}
    return {**p, **FIXED.get(model, {})}


def refit(rows: DataFrame, model: str, params: dict, output_dir: str, seed: int = DEFAULT_SEED) -> str:
    """Fits one candidate on all ``rows`` (preprocessing included) and stores its predictions on them."""
    fitted = prepare.fit_preprocessing(rows, prepare.PREDICTORS)
    fitted.write.mode("overwrite").parquet(f"{output_dir}/preprocessing")
    x = prepare.apply_preprocessing(rows, fitted, prepare.PREDICTORS, scale=SCALED.get(model, True))
    x = x.select(*SHEET, "label", F.array(*prepare.PREDICTORS).alias("x"))
    x = prepare.balanced_weights(x, "label")
    (scored,) = models.fit_predict(ModelSpec(model, _fit_params(model, params)), x, [x.select(*SHEET, "label", "x")], seed)
    scored.select(*SHEET, "label", "prediction", "probability").write.mode("overwrite").parquet(f"{output_dir}/predictions")
    return output_dir


def run_grid_search(
    rows: DataFrame,
    fold_table: DataFrame,
    output_dir: str,
    grids: dict[str, list[tuple[str, list]]] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One row per model and candidate: ``params, mean_f1, std_f1, best``; the best are refitted on all rows."""
    grids = grids or GRIDS
    spark = rows.sparkSession
    preds = search_predictions(rows, fold_table, grids, output_dir, seed)
    scores = mark_best(candidate_scores(preds, ["model", "candidate"]), ["model"])
    table = scores.join(F.broadcast(_candidate_frame(spark, grids)), ["model", "candidate"])
    table = table.select("model", "candidate", "params", "mean_f1", "std_f1", "best")
    table.write.mode("overwrite").parquet(f"{output_dir}/grid_search")
    stored = spark.read.parquet(f"{output_dir}/grid_search")
    for r in stored.where("best").select("model", "candidate").collect():
        refit(rows, r["model"], candidates(grids[r["model"]])[r["candidate"]], f"{output_dir}/refit/{r['model']}", seed)
    return stored


def run_nested_cross_validation(
    rows: DataFrame,
    output_dir: str,
    grids: dict[str, list[tuple[str, list]]] | None = None,
    outer_k: int = 5,
    inner_k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid search inside each outer training set, scored on the outer test folds.

    Inner folds are drawn from each outer fold's training rows only.  One row
    per model and metric: ``mean`` and population ``std`` over outer folds
    and ``final_params`` from a last search on all rows, whose best candidate
    is refitted on all rows and kept below ``output_dir``.
    """
    grids = grids or GRIDS
    spark = rows.sparkSession
    labels = rows.select(*SHEET, "label")
    outer = materialize(folds.stratified_folds(labels, SHEET, "label", outer_k, 1, seed), "outer_folds")
    # Each row under every outer fold whose training set holds it, then split again within that set.
    outer_train = outer.withColumn("outer", F.explode(F.sequence(F.lit(0), F.lit(outer_k - 1)))).where(F.col("outer") != F.col("fold"))
    inner = folds.stratified_folds(outer_train.select("outer", *SHEET, "label"), SHEET, "label", inner_k, 1, seed, groups=["outer"])
    inner = materialize(inner.select(*SHEET, "label", F.col("outer").alias("repeat"), "fold"), "inner_folds")
    inner_preds = search_predictions(rows, inner, grids, f"{output_dir}/inner", seed)
    per_outer = mark_best(candidate_scores(inner_preds, ["model", "repeat", "candidate"]), ["model", "repeat"])
    chosen = per_outer.where("best").select("model", F.col("repeat").alias("outer"), "candidate").collect()

    # Refit each outer fold's choice on its training rows and score its test rows.
    outer_splits = {s: Splits(rows, outer, f"{output_dir}/outer_{'scaled' if s else 'plain'}", scale=s) for s in {SCALED.get(m, True) for m in grids}}
    keep = [*SPLIT, *SHEET, "label"]

    # Linear families fit every outer fold that chose the same candidate at once; trees fit per fold.
    refits: dict[tuple, list[int]] = {}
    for c in chosen:
        refits.setdefault((c["model"], c["candidate"]), []).append(c["outer"])
    jobs = []
    for (model, cand), outs in refits.items():
        jobs += [(model, cand, outs)] if model in models.LINEAR_FAMILIES else [(model, cand, [o]) for o in outs]

    def run(job):
        model, cand, outs = job
        splits = outer_splits[SCALED.get(model, True)]
        where = (F.col("repeat") == 0) & F.col("fold").isin(*outs)
        train, test = splits.train.where(where), splits.test.where(where)
        spec = ModelSpec(model, _fit_params(model, candidates(grids[model])[cand]))
        if model in models.LINEAR_FAMILIES:
            (pred,) = models.fit_predict_splits(spec, train, [test.select(*keep, "x")], SPLIT, seed)
        else:
            (pred,) = models.fit_predict(spec, train, [test.select(*keep, "x")], seed)
        path = f"{output_dir}/outer_predictions/{model}_{cand}_{'_'.join(map(str, outs))}"
        pred.select(F.lit(model).alias("model"), *keep, "prediction").write.mode("overwrite").parquet(path)
        return path

    with cf.ThreadPoolExecutor(max_workers=min(8, max(1, os.cpu_count() or 2))) as pool:
        paths = [fut.result() for fut in cf.as_completed([pool.submit(run, j) for j in jobs])]
    outer_preds = spark.read.parquet(*paths)
    metrics = fold_scores(outer_preds, ["model", *SPLIT]).groupBy("model", "metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))

    # Final parameters: a last search over inner folds of all rows.
    final_folds = materialize(folds.stratified_folds(labels, SHEET, "label", inner_k, 1, seed), "final_folds")
    final = run_grid_search(rows, final_folds, f"{output_dir}/final", grids, seed).where("best").select("model", F.col("params").alias("final_params"))
    out = metrics.join(F.broadcast(final), "model").select("model", "metric", "mean", "std", "final_params")
    out.write.mode("overwrite").parquet(f"{output_dir}/nested")
    return spark.read.parquet(f"{output_dir}/nested")


# Queries.


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate of the four grids on the 20 x 5 stratified folds of the mean score table."""
    out = job_dir(spark, "grid_search")
    rows = score_rows(_mean_table(spark, folder))
    fold_table = materialize(folds.stratified_folds(rows.select(*SHEET, "label"), SHEET, "label", 5, 20, DEFAULT_SEED), "folds")
    return run_grid_search(rows, fold_table, out)


def nested_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned-model metrics over 5 outer folds with 5 inner folds, and the final parameters."""
    out = job_dir(spark, "nested_cross_validation")
    rows = score_rows(_mean_table(spark, folder))
    return run_nested_cross_validation(rows, out)
