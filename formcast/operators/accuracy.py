"""How good the stored predictions were: errors over time and calibration.

Predictions meet the logs of their games once and are then turned into a row per
stat, so all figures of a report come out of one join and one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast import ALL_STATS, COMBOS, STATS
from formcast.functions.columns import nan_to_null
from formcast.operators import features as ft

#: How many deviations around the mean hold the given percentage of a normal distribution.
LEVELS = {50: 0.674490, 80: 1.281552, 95: 1.959964}


def _known(value: Column) -> Column:
    return nan_to_null(value.cast("double"))


def predicted_and_actual(predictions: DataFrame, logs: DataFrame) -> DataFrame:
    """Each prediction with its game's log: ``predicted_*`` and ``actual_*`` for
    every stat, NULL or NaN as NULL."""
    actual = logs.select("player_id", "game_id", *[_known(F.col(s)).alias(f"actual_{s}") for s in STATS])
    return (predictions.select("prediction_date", "model_run_id", "player_id", "game_id", F.col("actual_pts").alias("stored_pts"),
                               *[_known(F.col(f"predicted_{s}")).alias(f"predicted_{s}") for s in STATS])
            .join(actual, ["player_id", "game_id"], "left"))


def accuracy_over_time(predictions: DataFrame, logs: DataFrame, games: DataFrame, partitions: int | None = None) -> DataFrame:
    """Mean error and bias per prediction date, model run and stat, next to the
    error of the player's 10-game mean before the game. Stored actual points come
    before the log's. Pairs without a prediction or a result don't count."""
    mine = logs.join(predictions.select("player_id").distinct(), "player_id", "left_semi")
    usual = ft.rolling_means(ft.player_logs_as_of(mine, games), partitions).select("player_id", "game_id", *[f"roll10_{s}" for s in STATS])
    rows = F.array(*[F.struct(F.lit(s).alias("stat"), F.col(f"predicted_{s}").alias("predicted"), F.col(f"roll10_{s}").alias("usual"),
                              (F.coalesce("stored_pts", "actual_pts") if s == "pts" else F.col(f"actual_{s}")).alias("actual")) for s in STATS])
    pairs = (predicted_and_actual(predictions, logs).join(usual, ["player_id", "game_id"], "left")
             .select("prediction_date", "model_run_id", F.inline(rows)).where("predicted is not null and actual is not null"))
    missed, usually = F.col("actual") - F.col("predicted"), F.abs(F.col("actual") - F.col("usual"))
    return pairs.groupBy("prediction_date", "model_run_id", "stat").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(missed)).alias("mae"), F.avg(missed).alias("bias"),
        F.count(usually).alias("n_roll10"), F.avg(usually).alias("roll10_mae"))


def calibration_check(predictions: DataFrame, logs: DataFrame, residuals: DataFrame) -> DataFrame:
    """Percentage of results inside the ranges that the residual fits (``residuals``:
    ``stat``, ``residual_mean``, ``residual_std``) give around a prediction, for
    every stat and combo and for ranges meant to hold 50, 80 and 95 percent."""
    def total(side: str, stat: str) -> Column:
        return sum((F.col(f"{side}_{p}") for p in COMBOS.get(stat, (stat,))), F.lit(0.0))

    rows = F.array(*[F.struct(F.lit(s).alias("stat"), (total("actual", s) - total("predicted", s)).alias("missed")) for s in ALL_STATS])
    missed = predicted_and_actual(predictions, logs).select(F.inline(rows)).where("missed is not null")
    away = F.abs(F.col("missed") - F.col("residual_mean"))
    found = (missed.join(F.broadcast(residuals), "stat").groupBy("stat")  # a row per stat
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("missed").alias("observed_std"),
                  *[F.avg((away <= z * F.col("residual_std")).cast("double")).alias(f"inside_{level}") for level, z in LEVELS.items()]))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), (100 * F.col(f"inside_{level}")).alias("coverage")) for level in LEVELS])
    return (residuals.join(found, "stat", "left").select("stat", "n", "residual_std", "observed_std", F.inline(levels))
            .select("stat", "level", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "coverage", F.col("residual_std").alias("expected_std"), "observed_std"))
