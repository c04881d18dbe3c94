"""Model registry reads and calibrated over/under probabilities.

The registry (``model_runs``) is append-only; "active" means the newest run
of a stat by ``trained_at`` then ``run_id``. Residual fits give the mean and
deviation of ``actual - predicted`` that turn a point prediction into a
probability of going over a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import COMBOS, STATS
from formcast.functions.columns import normal_cdf

MIN_RESIDUALS = 30


def active_models(runs: DataFrame) -> DataFrame:
    """Newest run of each stat, with its artifact."""
    best = runs.groupBy("stat").agg(
        F.max(F.struct("trained_at", "run_id", "train_end_date", "artifact_path")).alias("r"))
    return best.select("stat", "r.run_id", "r.trained_at", "r.train_end_date", "r.artifact_path")


def latest_model_info(runs: DataFrame) -> DataFrame:
    """The newest run of any stat, with both errors; no row for an empty registry."""
    return (runs.orderBy(F.col("trained_at").desc(), F.col("run_id").desc()).limit(1)
            .select("run_id", "stat", "trained_at", "train_end_date", "cv_mae", "baseline_mae"))


def latest_residual_params(runs: DataFrame) -> DataFrame:
    """Per stat, the residual fit of the newest run with a usable deviation
    (not NULL, not NaN, above 0). A missing or NaN mean reads as 0."""
    usable = runs.where(F.col("residual_std").isNotNull() & ~F.isnan("residual_std") & (F.col("residual_std") > 0))
    mean = F.when(F.col("residual_mean").isNull() | F.isnan("residual_mean"), F.lit(0.0)).otherwise(
        F.col("residual_mean"))
    best = usable.groupBy("stat").agg(
        F.max(F.struct("trained_at", "run_id", mean.alias("residual_mean"), "residual_std")).alias("r"))
    return best.select("stat", "r.run_id", "r.residual_mean", "r.residual_std")


def combo_parts(spark: SparkSession) -> DataFrame:
    """The stat-to-part lookup: each single stat is its own part."""
    rows = [(s, s) for s in STATS] + [(c, p) for c, parts in COMBOS.items() for p in parts]
    return spark.createDataFrame(rows, "stat string, part string")


def combo_residuals(params: DataFrame) -> DataFrame:
    """Residual mean and deviation of every stat and combo, parts assumed
    independent: means add, variances add. A missing part gives NULL."""
    parts = combo_parts(params.sparkSession)
    p = params.select(F.col("stat").alias("part"), "residual_mean", "residual_std")
    j = parts.join(F.broadcast(p), "part", "left")
    agg = j.groupBy("stat").agg(
        F.count(F.lit(1)).alias("n_parts"), F.count("residual_std").alias("n_found"),
        F.sum("residual_mean").alias("m"), F.sqrt(F.sum(F.col("residual_std") * F.col("residual_std"))).alias("s"))
    complete = F.col("n_parts") == F.col("n_found")
    return agg.select("stat", F.when(complete, F.col("m")).alias("residual_mean"),
                      F.when(complete, F.col("s")).alias("residual_std"))


def over_under(lines: DataFrame, combo_preds: DataFrame, residuals: DataFrame) -> DataFrame:
    """Probability that each line goes over, from the prediction and residual fit.

    z = (line - predicted - mean) / std; p_over = 1 - Phi(z). Probabilities and
    edge are rounded to 4 places last; the lean follows the rounded edge. A
    NULL prediction or a missing or non-positive deviation gives NULLs.
    """
    ln = lines.where(F.col("line") > 0).select("player_id", "stat", "line")
    j = (ln.join(combo_preds, ["player_id", "stat"], "inner")
         .join(F.broadcast(residuals), "stat", "left"))
    ok = F.col("predicted").isNotNull() & F.col("residual_std").isNotNull() & (F.col("residual_std") > 0)
    z = (F.col("line") - F.col("predicted") - F.coalesce(F.col("residual_mean"), F.lit(0.0))) / F.col("residual_std")
    p_over = F.lit(1.0) - normal_cdf(z)
    edge = F.round(p_over - 0.5, 4)
    return j.select(
        "player_id", "stat", "line", "model_run_id", "game_id", "predicted",
        F.when(ok, F.round(p_over, 4)).alias("p_over"),
        F.when(ok, F.round(F.lit(1.0) - p_over, 4)).alias("p_under"),
        F.when(ok, edge).alias("edge"),
        F.when(ok, F.when(edge > 0, "Over").otherwise("Under")).alias("lean"))


def residual_fit(predictions: DataFrame) -> DataFrame:
    """Gaussian fit of actual minus predicted points per model run: mean and
    population deviation, or (0, NULL) below 30 residuals."""
    r = predictions.where(F.col("actual_pts").isNotNull()).select(
        "model_run_id", (F.col("actual_pts") - F.col("predicted_pts")).alias("res"))
    agg = r.groupBy("model_run_id").agg(F.count(F.lit(1)).alias("n"), F.avg("res").alias("m"),
                                        F.stddev_pop("res").alias("s"))
    enough = F.col("n") >= MIN_RESIDUALS
    return agg.select("model_run_id", "n",
                      F.when(enough, F.col("m")).otherwise(F.lit(0.0)).alias("residual_mean"),
                      F.when(enough, F.col("s")).alias("residual_std"))
