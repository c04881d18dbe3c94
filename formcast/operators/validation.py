"""Walk-forward validation over the complete training rows of each stat.

Fold k of a stat has cut-off T = min_date + min_train_days + k * fold_days, trains
on game_date <= T and validates on T < game_date <= T + fold_days. Validation
windows are disjoint, so every row belongs to at most one fold's validation set
and its fold number is plain arithmetic on its date.

The walk-forward learner is least squares (optionally ridge) solved from
sufficient statistics: z z^T with z = (1, inputs, y), summed over the rows up to
each cut-off. All folds and all ridge
settings of a search therefore cost one pass over the training rows to fit and
one pass over the validation rows to score, whatever the number of folds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


FOLD_DAYS = 30
MIN_TRAIN_DAYS = 365
MIN_VAL_ROWS = 10

# Unified design columns of complete_cases rows; shot attempts are 0 for
# stats that do not use them, which leaves their coefficient at 0.
DESIGN = ("roll5_s", "roll10_s", "season_avg_s", "roll5_min", "roll10_min", "season_avg_min",
          "roll5_fga", "roll10_fga", "games_played_season", "rest_days", "is_back_to_back", "is_home",
          "opp_def_rating_roll10", "opp_pace_roll10", "is_cold_start")


def _z() -> list[Column]:
    return [F.lit(1.0)] + [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in DESIGN] + [F.col("y").cast("double")]


def _pairs(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i, n)]


def fold_of(date: Column, min_date: Column, fold_days: int, min_train_days: int) -> Column:
    """Index of the fold whose validation window holds ``date`` (may be negative)."""
    return F.floor((F.datediff(date, min_date) - min_train_days - 1) / fold_days).cast("int")


def walk_forward_folds(cases: DataFrame, fold_days: int = FOLD_DAYS, min_train_days: int = MIN_TRAIN_DAYS,
                       val_start_date: dt.date | None = None, min_val_rows: int = MIN_VAL_ROWS) -> DataFrame:
    """Kept folds per stat with their dates and row counts.

    Counts come from per-day row counts, kept in the checkpoint folder, so ``cases``
    are read once and never stored. Skipped folds keep their number (the grid does
    not move); a too-short history gives no rows.
    """
    per_day = cases.groupBy("stat", "game_date").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    bounds = per_day.groupBy("stat").agg(F.min("game_date").alias("min_date"), F.max("game_date").alias("max_date"))
    kmax = F.floor((F.datediff("max_date", "min_date") - min_train_days - fold_days) / fold_days).cast("int")
    grid = (bounds.where(kmax >= 0)
            .select("stat", "min_date", F.explode(F.sequence(F.lit(0), kmax)).alias("fold"))
            .withColumn("cutoff", F.date_add("min_date", F.col("fold") * fold_days + min_train_days))
            .withColumn("val_end", F.date_add("cutoff", fold_days)))
    j = grid.join(per_day, "stat")
    counts = j.groupBy("stat", "fold", "cutoff", "val_end").agg(
        F.sum(F.when(F.col("game_date") <= F.col("cutoff"), F.col("n")).otherwise(0)).alias("n_train"),
        F.sum(F.when((F.col("game_date") > F.col("cutoff")) & (F.col("game_date") <= F.col("val_end")),
                     F.col("n")).otherwise(0)).alias("n_val"))
    kept = counts.where(F.col("n_val") >= min_val_rows)
    if val_start_date is not None:
        kept = kept.where(F.date_add("cutoff", 1) >= F.lit(val_start_date))
    return kept.select("stat", F.col("fold").cast("int"), "cutoff", F.date_add("cutoff", 1).alias("val_start"),
                       "val_end", F.col("n_train").cast("bigint"), F.col("n_val").cast("bigint"))


def _sums_until(cutoffs: dict[str, list[tuple[dt.date, int]]]):
    """Summed z z^T of a task's rows up to each fold's cut-off, a row per fold."""
    days = {stat: np.array([day for day, _ in own], "datetime64[D]") for stat, own in cutoffs.items()}
    n = len(DESIGN) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {stat: np.zeros((len(own), n, n)) for stat, own in days.items()}
        for batch in batches:
            stats, date = batch.column("stat"), batch.column("game_date").to_numpy(zero_copy_only=False).astype("datetime64[D]")
            z = np.column_stack([batch.column(f"z{i}").to_numpy(zero_copy_only=False) for i in range(n)])
            for stat, own in days.items():
                rows = np.flatnonzero(pc.equal(stats, stat).to_numpy(zero_copy_only=False))
                period = np.searchsorted(own, date[rows])  # the first cut-off that the row is not after
                order = np.argsort(period, kind="stable")
                ordered, edges = z[rows[order]], np.searchsorted(period[order], np.arange(len(own) + 1))
                for k in np.flatnonzero(np.diff(edges)):
                    part = ordered[edges[k]:edges[k + 1]]
                    sums[stat][k] += part.T @ part
        upper = np.triu_indices(n)
        for stat, own in sums.items():
            until = np.cumsum(own, axis=0)
            seen = np.flatnonzero(until[:, 0, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([stat] * len(seen), pa.string()), pa.array([cutoffs[stat][k][1] for k in seen], pa.int32()),
                 pa.array([until[k][upper] for k in seen], pa.list_(pa.float64()))], names=["stat", "fold", "sums"])

    return run


def fold_statistics(cases: DataFrame, folds: DataFrame) -> DataFrame:
    """Summed z z^T of each fold's training rows (upper triangle, flat array).

    Each task multiplies the rows between two cut-offs as one matrix and gives one
    row per fold, so what is shuffled depends on the folds, not on the rows. Only
    the fold grid reaches the driver.
    """
    z = _z()
    cutoffs: dict[str, list[tuple[dt.date, int]]] = {}
    for r in folds.select("stat", "cutoff", "fold").orderBy("stat", "cutoff").collect():
        cutoffs.setdefault(r["stat"], []).append((r["cutoff"], r["fold"]))
    rows = cases.where(F.col("game_date").isNotNull()).select("stat", "game_date", *[c.alias(f"z{i}") for i, c in enumerate(z)])
    sums = rows.mapInArrow(_sums_until(cutoffs), "stat string, fold int, sums array<double>")
    return sums.groupBy("stat", "fold").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(len(_pairs(len(z))))]).alias("xtx"))


def _solver(n: int):
    pairs = _pairs(n)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            m = np.zeros((n, n))
            for (i, j), v in zip(pairs, row["xtx"]):
                m[i, j] = m[j, i] = v
            a, b = m[: n - 1, : n - 1], m[: n - 1, n - 1]
            pen = np.eye(n - 1) * float(row["ridge"])
            pen[0, 0] = 0.0
            beta = np.linalg.lstsq(a + pen, b, rcond=None)[0]
            out.append((row["stat"], int(row["fold"]), int(row["trial"]), beta.tolist()))
        return pd.DataFrame(out, columns=["stat", "fold", "trial", "beta"])
    return solve


def fit_folds(stats: DataFrame, ridges: DataFrame) -> DataFrame:
    """Coefficients per (stat, fold, trial) from fold statistics and each
    trial's ridge penalty (``ridges``: stat, trial, ridge). One group per stat
    holds its folds x trials small matrices (bounded by the fold grid and the
    trial count, never by rows), solved in one call."""
    n = len(DESIGN) + 2
    j = stats.join(F.broadcast(ridges), "stat")
    schema = T.StructType([T.StructField("stat", T.StringType()), T.StructField("fold", T.IntegerType()),
                           T.StructField("trial", T.IntegerType()),
                           T.StructField("beta", T.ArrayType(T.DoubleType()))])
    return j.groupBy("stat").applyInPandas(_solver(n), schema)


def predict_linear(beta: Column) -> Column:
    """Least-squares prediction from a coefficient array over the design columns."""
    pred = F.element_at(beta, 1)
    for i, c in enumerate(DESIGN):
        pred = pred + F.element_at(beta, i + 2) * F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return pred


def validation_rows(cases: DataFrame, folds: DataFrame, fold_days: int = FOLD_DAYS,
                    min_train_days: int = MIN_TRAIN_DAYS) -> DataFrame:
    """Rows inside a kept fold's validation window, tagged with that fold."""
    mins = cases.groupBy("stat").agg(F.min("game_date").alias("_min"))
    tagged = cases.join(F.broadcast(mins), "stat").withColumn(
        "fold", fold_of(F.col("game_date"), F.col("_min"), fold_days, min_train_days))
    return tagged.join(F.broadcast(folds.select("stat", "fold")), ["stat", "fold"], "left_semi").drop("_min")


def residuals(cases: DataFrame, folds: DataFrame, coefs: DataFrame, fold_days: int = FOLD_DAYS,
              min_train_days: int = MIN_TRAIN_DAYS) -> DataFrame:
    """Validation residuals y - prediction of every kept fold (and trial)."""
    val = validation_rows(cases, folds, fold_days, min_train_days)
    j = val.join(F.broadcast(coefs), ["stat", "fold"])
    return j.select("stat", "fold", "trial", "player_id", "game_id", "game_date", "y",
                    (F.col("y") - predict_linear(F.col("beta"))).alias("residual"))


def fold_errors(res: DataFrame) -> DataFrame:
    return res.groupBy("stat", "fold", "trial").agg(F.avg(F.abs("residual")).alias("mae"),
                                                    F.count(F.lit(1)).alias("n_val"))


def walk_forward_cv(cases: DataFrame, folds: DataFrame, ridge: float = 0.0, fold_days: int = FOLD_DAYS,
                    min_train_days: int = MIN_TRAIN_DAYS) -> tuple[DataFrame, DataFrame]:
    """(per-fold errors, residuals) of the least-squares learner on every fold."""
    ridges = folds.select("stat").distinct().select("stat", F.lit(0).alias("trial"), F.lit(float(ridge)).alias("ridge"))
    coefs = fit_folds(fold_statistics(cases, folds), ridges)
    res = residuals(cases, folds, coefs, fold_days, min_train_days)
    errs = fold_errors(res).select("stat", "fold", "mae", "n_val")
    return errs, res.drop("trial")


def headline(errors: DataFrame) -> DataFrame:
    """Unweighted mean of fold errors per stat, and the fold count."""
    return errors.groupBy("stat").agg(F.avg("mae").alias("cv_mae"), F.count(F.lit(1)).cast("int").alias("n_folds"))


def baseline_gate(cv: DataFrame, baselines: DataFrame) -> DataFrame:
    """Whether each stat's CV error is strictly below both naive baselines."""
    j = cv.join(baselines, "stat", "left")
    beats_s = F.coalesce(F.col("cv_mae") < F.col("season_avg_mae"), F.lit(False))
    beats_r = F.coalesce(F.col("cv_mae") < F.col("roll10_mae"), F.lit(False))
    imp = F.when(F.col("roll10_mae").isNull() | (F.col("roll10_mae") == 0), None).otherwise(
        (F.col("roll10_mae") - F.col("cv_mae")) / F.col("roll10_mae") * 100.0)
    return j.select("stat", "cv_mae", "season_avg_mae", "roll10_mae", beats_s.alias("beats_season_avg"),
                    beats_r.alias("beats_roll10"), (beats_s & beats_r).alias("passed"), imp.alias("improvement_pct"))
