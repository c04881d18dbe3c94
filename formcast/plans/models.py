"""Model jobs over a warehouse folder: walk-forward validation, settings
search, final fits, the registry, scoring and the retraining job.

Walk-forward errors come from the least-squares learner of ``validation``,
which fits every fold of every stat in one pass, or from boosted trees fitted
fold by fold. Retraining searches, validates, calibrates and registers one and
the same learner. Models are saved under the
warehouse folder (shared storage) and registered in ``model_runs``.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import STATS
from formcast.operators import boosting
from formcast.operators import features as ft
from formcast.operators import registry as reg
from formcast.operators import replay
from formcast.operators import training as tr
from formcast.operators import validation as val
from formcast.plans.common import TASK_ROWS, as_date, latest_game_date, reader, scalar, timeline_tasks, writer
from formcast.plans.store import materialize
from formcast.schemas import MODEL_RUNS
from formcast.sources.tables import Warehouse, write_partitioned


def feature_table(wh: Warehouse, as_of=None) -> DataFrame:
    """The feature matrix, written once to the warehouse (partitioned by season)
    and read back, so the many jobs of a training run share one computation."""
    games, logs = wh["games"], wh["player_game_logs"]
    day = as_date(as_of) or latest_game_date(games)
    feats = ft.build_features(logs, games, wh["team_game_logs"], day, partitions=timeline_tasks(logs, TASK_ROWS))
    if wh.root is None:
        return feats
    path = f"{wh.root}/features"
    write_partitioned(feats, path, ["season"])
    return wh.spark.read.parquet(path).select(*ft.FEATURE_COLUMNS)


def all_complete_cases(features: DataFrame, stats=STATS) -> DataFrame:
    """Complete training rows of every stat, from one scan of the features."""
    return ft.stat_feature_set(features, stats).where(ft.is_complete())


# ------------------------------------------------------------ library jobs


def cross_validate(cases: DataFrame, folds: DataFrame, ridge: float = 0.0,
                   wh: Warehouse | None = None, learner: str = "linear",
                   settings: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-fold errors and residuals; residuals are written as a table when a
    writable warehouse is given.

    ``learner`` is ``"linear"`` (least squares with an optional ridge penalty,
    every fold in one pass) or ``"trees"`` (one boosted-tree fit per fold with
    ``settings``, early-stopped on the fold's validation rows).
    """
    if learner == "trees":
        res = tr.tree_fold_residuals(cases, folds, settings)
        errs = val.fold_errors(res.withColumn("trial", F.lit(0))).select("stat", "fold", "mae", "n_val")
    elif learner == "linear":
        errs, res = val.walk_forward_cv(cases, folds, ridge)
    else:
        raise ValueError(f"unknown learner {learner!r}; expected 'linear' or 'trees'")
    if wh is not None and wh.root is not None:
        path = f"{wh.root}/cv_residuals"
        write_partitioned(res, path, ["stat"])
        res = wh.spark.read.parquet(path)
        errs = val.fold_errors(res.withColumn("trial", F.lit(0))).select("stat", "fold", "mae", "n_val")
    return errs, res


def fit_models(wh: Warehouse, features: DataFrame, settings: dict | None = None,
               stats=STATS, ridges: dict[str, float] | None = None) -> DataFrame:
    """Fit and save the final regressor of each stat: boosted trees with
    ``settings``, or ridge regression with each stat's penalty in ``ridges``. One
    row per stat with rows used, last training date and artifact path. The trees of
    all stats grow in the same jobs; ridge models are fitted concurrently."""
    base = f"{wh.root}/models"
    run = uuid.uuid4().hex[:12]

    def ridge(stat: str):
        rows = tr.training_rows(features, stat)
        return tr.ridge_regressor(stat, ridges[stat], rows).fit(rows), *rows.agg(F.count(F.lit(1)), F.max("game_date")).first()

    if ridges is None:
        fitted = tr.fit_trees(features, stats, settings or tr.DEFAULT_SETTINGS)
    else:
        with ThreadPoolExecutor(max_workers=len(stats)) as pool:
            fitted = dict(zip(stats, pool.map(ridge, stats), strict=True))
    rows = []
    for stat, (model, n, last) in fitted.items():
        path = f"{base}/{stat}/{run}"
        model.write().overwrite().save(path)
        rows.append((stat, n, last, path))
    return wh.spark.createDataFrame(rows, "stat string, n_train bigint, train_end_date date, artifact_path string")


def register(wh: Warehouse, stat: str, artifact_path: str, cv_mae: float, baseline_mae: float | None,
             params: dict, train_end_date: dt.date, residual_mean: float | None, residual_std: float | None,
             trained_at: dt.datetime | None = None) -> DataFrame:
    """Append one registry row: run_id = greatest + 1 (1 if empty), NaN
    deviation stored as NULL. Returns the whole registry."""
    runs = wh["model_runs"]
    last = scalar(runs.agg(F.max("run_id")))
    run_id = 1 if last is None else int(last) + 1
    when = trained_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    std = None if residual_std is None or residual_std != residual_std else float(residual_std)
    row = wh.spark.createDataFrame(
        [(run_id, when, train_end_date, float(cv_mae), None if baseline_mae is None else float(baseline_mae),
          json.dumps(params, sort_keys=True), artifact_path, stat,
          None if residual_mean is None else float(residual_mean), std)], MODEL_RUNS)
    return wh.append("model_runs", row)


def active_model(wh: Warehouse, stat: str) -> tuple[PipelineModel, int] | None:
    """The newest registered model of a stat, or None if the stat has no run."""
    row = reg.active_models(wh["model_runs"]).where(F.col("stat") == stat).first()
    if row is None:
        return None
    return PipelineModel.load(row["artifact_path"]), int(row["run_id"])


def score_rows(wh: Warehouse, rows: DataFrame, stat: str) -> DataFrame:
    """``player_id, game_id, game_date, predicted`` for every row, none dropped."""
    found = active_model(wh, stat)
    if found is None:
        raise LookupError(f"no registered model for {stat}")
    return tr.predict(found[0], rows, stat, ["player_id", "game_id", "game_date"])


def score_all(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Four predictions side by side; the points model is required, another
    missing model gives a NULL column. Rows carry the points run id."""
    pts = active_model(wh, "pts")
    if pts is None:
        raise LookupError("no registered points model")
    keep = ["player_id", "game_id", "game_date"]
    out = tr.predict(pts[0], rows, "pts", rows.columns).withColumnRenamed("predicted", "predicted_pts")
    for stat in STATS[1:]:
        found = active_model(wh, stat)
        if found is None:
            out = out.withColumn(f"predicted_{stat}", F.lit(None).cast("double"))
        else:
            out = tr.predict(found[0], out, stat, out.columns).withColumnRenamed("predicted", f"predicted_{stat}")
    return out.select(*keep, F.lit(pts[1]).cast("bigint").alias("model_run_id"),
                      *[f"predicted_{s}" for s in STATS])


def model_error(wh: Warehouse, features: DataFrame, stats=STATS) -> DataFrame:
    """MAE of each stat's active model on its complete rows."""
    parts = []
    for stat in stats:
        found = active_model(wh, stat)
        if found is None:
            continue
        full = features.na.drop(subset=[stat, *ft.stat_inputs(stat)])
        scored = tr.predict(found[0], full, stat, [stat])
        parts.append(scored.agg(F.count(F.lit(1)).alias("n"),
                                F.avg(F.abs(F.col(stat) - F.col("predicted"))).alias("mae"))
                     .select(F.lit(stat).alias("stat"), "n", "mae"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retrain_all(wh: Warehouse, as_of=None, trials: int = tr.TRIALS, settings: dict | None = None,
                trained_at: dt.datetime | None = None, learner: str = "linear") -> DataFrame:
    """Per stat: baselines, settings search, walk-forward validation, residual
    fit, final fit and registration (even when the gate fails). One summary
    row per stat.

    ``learner`` governs every step. ``"linear"`` searches the ridge penalty,
    validates with the best one and registers a ridge model with it; ``"trees"``
    validates boosted trees with ``settings`` fold by fold and registers them.
    A history too short for any fold stores an error of NaN and never passes."""
    spark = wh.spark
    feats = feature_table(wh, as_of).persist()
    cases = all_complete_cases(feats).persist()
    base = ft.baseline_mae(feats).collect()
    baselines = {r["stat"]: r for r in base}
    folds = val.walk_forward_folds(cases).persist()
    ridges = None
    if learner == "linear":
        search = tr.search_settings(cases, folds, tr.draw_trials(trials)).where("best").collect()
        ridges = dict.fromkeys(STATS, 0.0) | {r["stat"]: json.loads(r["params"])["ridge"] for r in search}
    fits = {r["stat"]: r for r in fit_models(wh, feats, settings, ridges=ridges).collect()}
    last_feature_date = scalar(feats.agg(F.max("game_date")))
    rows = []
    for stat in STATS:
        ridge = ridges[stat] if ridges else 0.0
        errs, res = cross_validate(cases.where(F.col("stat") == stat), folds.where(F.col("stat") == stat), ridge,
                                   learner=learner, settings=settings)
        cv = errs.agg(F.avg("mae"), F.count(F.lit(1))).first()
        fit_r = res.agg(F.count(F.lit(1)), F.avg("residual"), F.stddev_pop("residual")).first()
        n_res = fit_r[0]
        r_mean, r_std = (fit_r[1], fit_r[2]) if n_res >= reg.MIN_RESIDUALS else (0.0, None)
        b = baselines[stat]
        cv_mae = cv[0]
        params = {"learner": learner} | ({"ridge": ridge} if ridges else settings or tr.DEFAULT_SETTINGS)
        f = fits[stat]
        register(wh, stat, f["artifact_path"], cv_mae if cv_mae is not None else float("nan"),
                 b["roll10_mae"], params, last_feature_date, r_mean, r_std, trained_at)
        passed = (cv_mae is not None and b["season_avg_mae"] is not None and b["roll10_mae"] is not None
                  and cv_mae < b["season_avg_mae"] and cv_mae < b["roll10_mae"])
        rows.append((stat, cv_mae, b["season_avg_mae"], b["roll10_mae"], int(cv[1]),
                     None if r_mean is None else round(float(r_mean), 4),
                     None if r_std is None else round(float(r_std), 4),
                     f["artifact_path"], last_feature_date, bool(passed)))
    feats.unpersist()
    cases.unpersist()
    folds.unpersist()
    return spark.createDataFrame(rows, "stat string, cv_mae double, season_avg_mae double, roll10_mae double, "
                                       "n_folds int, residual_mean double, residual_std double, "
                                       "artifact_path string, train_end_date date, passed boolean")


# ------------------------------------------------------------ query functions


def _features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The feature matrix as a table of its own: every model query reads it several
    times, and each time only the columns that it needs."""
    return feature_table(writer(spark, root, "features"), as_of)


def _cases(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Complete training rows of every stat, made from the feature table at each
    reading: they are four times as many and never stored."""
    return all_complete_cases(_features(spark, root, as_of))


def walk_forward_folds(spark: SparkSession, root: str, fold_days: int = val.FOLD_DAYS,
                       min_train_days: int = val.MIN_TRAIN_DAYS, val_start_date=None) -> DataFrame:
    wh = reader(spark, root)
    games = wh["games"]
    feats = ft.build_features(wh["player_game_logs"], games, wh["team_game_logs"], latest_game_date(games),
                              partitions=timeline_tasks(wh["player_game_logs"]))
    return val.walk_forward_folds(all_complete_cases(feats), fold_days, min_train_days, as_date(val_start_date))


def walk_forward_cv(spark: SparkSession, root: str, learner: str = "linear",
                    settings: dict | None = None) -> DataFrame:
    """Per-fold validation error of every stat; residuals kept as a table.
    ``learner="trees"`` validates the boosted-tree regressor fold by fold."""
    wh = writer(spark, root, "walk-forward")
    cases = all_complete_cases(feature_table(wh))
    folds = val.walk_forward_folds(cases)
    return cross_validate(cases, folds, wh=wh, learner=learner, settings=settings)[0]


def early_stopping(spark: SparkSession, root: str, patience: int = 50, max_rounds: int = 100) -> DataFrame:
    """The best tree count of every walk-forward fold, and the errors on the way."""
    cases = _cases(spark, root)
    return boosting.early_stopping(cases, materialize(val.walk_forward_folds(cases)), patience, max_rounds)


def replay_season(spark: SparkSession, root: str, first=None, last=None, retrain_days: int = 14, rounds: int = 60) -> DataFrame:
    """Each day from ``first`` to ``last`` (default: the latest game's season) scored
    as it would have been that morning, with models fitted on earlier games every
    ``retrain_days`` days, next to what then happened."""
    wh = reader(spark, root)
    logs, games, team_logs = wh["player_game_logs"], wh["games"], wh["team_game_logs"]
    season = scalar(games.agg(F.max_by("season", F.struct("game_date", "game_id"))))
    bounds = games.where(F.col("season") == season).agg(F.min("game_date"), F.max("game_date")).first()
    first, last = as_date(first) or bounds[0], as_date(last) or bounds[1]
    feats = _features(spark, root, last)
    cases = all_complete_cases(feats)
    cutoffs = [first + dt.timedelta(d - 1) for d in range(0, (last - first).days + 1, retrain_days)]
    fitted = [boosting.Booster((s, c), s, c, max_rounds=rounds) for s in STATS for c in cutoffs]
    boosting.boost(cases, fitted)
    known = cases.where("stat = 'pts'").agg(*[F.max(F.when(F.col("game_date") <= F.lit(c), F.col("game_date"))) for c in cutoffs]).first()
    turn = F.floor(F.datediff("game_date", F.lit(first)) / retrain_days).cast("int")
    rows = replay.scoring_rows(feats, logs, games, team_logs, wh["players"], first, last)
    numbered = ft.stat_feature_set(rows.withColumns({s: F.lit(None).cast("int") for s in STATS})).withColumn(
        "model", F.element_at(F.create_map(*[F.lit(x) for i, s in enumerate(STATS) for x in (s, i * len(cutoffs))]), F.col("stat")) + turn)
    scored = (boosting.predictions(numbered, fitted, ["stat", "player_id", "game_id", "game_date"]).groupBy("player_id", "game_id", "game_date")
              .agg(*[F.max(F.when(F.col("stat") == s, F.col("predicted"))).alias(f"predicted_{s}") for s in STATS]))
    actual = logs.select("player_id", "game_id", *[F.col(s).alias(f"actual_{s}") for s in STATS])
    ends = F.array(*[F.lit(d).cast("date") for d in known])
    return (scored.join(actual, ["player_id", "game_id"], "left")
            .select("player_id", "game_id", "game_date", F.get(ends, turn).alias("train_end_date"), *[f"predicted_{s}" for s in STATS], *[f"actual_{s}" for s in STATS]))


def tune_params(spark: SparkSession, root: str, trials: int = tr.TRIALS) -> DataFrame:
    cases = _cases(spark, root)
    folds = val.walk_forward_folds(cases)
    return tr.search_settings(cases, folds, tr.draw_trials(trials))


def prune_trials(spark: SparkSession, root: str, trials: int = tr.TRIALS) -> DataFrame:
    """Median early stopping replayed over the settings search's fold errors."""
    cases = _cases(spark, root)
    folds = val.walk_forward_folds(cases)
    return tr.prune_trials(tr.trial_errors(cases, folds, tr.draw_trials(trials)))


def fit_model(spark: SparkSession, root: str) -> DataFrame:
    """Final regressor per stat on all complete rows, saved under the warehouse."""
    wh = writer(spark, root, "fit")
    return fit_models(wh, feature_table(wh))


def feature_importance(spark: SparkSession, root: str, settings: dict | None = None) -> DataFrame:
    """How much each input matters to each stat's final model."""
    wh = writer(spark, root, "importance")
    feats = feature_table(wh)
    fits = fit_models(wh, feats, settings).collect()
    return reduce(DataFrame.unionByName, [tr.permutation_importance(feats, tr.load(spark, f["artifact_path"]), f["stat"]) for f in fits])


def score_artifact(spark: SparkSession, root: str, stat: str = "pts", artifact_path: str | None = None) -> DataFrame:
    """Score every feature row with the model saved at ``artifact_path``, without
    the registry; without a path a model is fitted and saved first."""
    if artifact_path is None:
        wh = writer(spark, root, "artifact")
        feats = feature_table(wh)
        artifact_path = fit_models(wh, feats, stats=(stat,)).first()["artifact_path"]
    else:
        feats = _features(spark, root)
    return (tr.predict(tr.load(spark, artifact_path), feats, stat, ["player_id", "game_id", "game_date"])
            .withColumn("model_run_id", F.lit(None).cast("bigint")))


def baseline_gate(spark: SparkSession, root: str) -> DataFrame:
    feats = _features(spark, root)
    cases = all_complete_cases(feats)
    errs, _ = val.walk_forward_cv(cases, val.walk_forward_folds(cases))
    base = ft.baseline_mae(feats).select("stat", "season_avg_mae", "roll10_mae")
    return val.baseline_gate(val.headline(errs).select("stat", "cv_mae"), base)


def retrain(spark: SparkSession, root: str, as_of=None, trials: int = tr.TRIALS,
            learner: str = "linear") -> DataFrame:
    wh = writer(spark, root, "retrain")
    return retrain_all(wh, as_of, trials, learner=learner)
