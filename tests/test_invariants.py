"""Invariants of features, folds, loads and models."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from formcast import schemas
from formcast.operators import features as ft
from formcast.operators import validation as val
from formcast.plans import features as fq
from formcast.plans import ingest as iq
from formcast.plans.common import writer
from tests.conftest import data_dir


def made_up_cases(spark, noise=2.0):
    """Seven made-up players who join at different times and play at irregular
    intervals; the target follows two of the inputs."""
    rng = random.Random(11)
    rows = []
    for player in range(7):
        day = dt.date(2022, 3, 5) + dt.timedelta(days=9 * player)
        for game in range(25 + 6 * player):
            xs = [round(rng.uniform(0, 30), 2) for _ in val.DESIGN]
            rows.append(("reb", 500 + player, f"{player}/{game}", day, 2 + 0.5 * xs[0] + 0.25 * xs[3] + rng.uniform(-noise, noise), *xs))
            day += dt.timedelta(days=rng.choice((1, 1, 2, 4, 7)))
    return rows, spark.createDataFrame(rows, "stat string, player_id long, game_id string, game_date date, y double, "
                                       + ", ".join(f"{c} double" for c in val.DESIGN))


def expected_folds(days, fold_days, min_train_days, min_rows=val.MIN_VAL_ROWS):
    """Folds by their definition: whole windows only, those with too few rows left out."""
    found, fold = [], 0
    cutoff = min(days) + dt.timedelta(days=min_train_days)
    while cutoff + dt.timedelta(days=fold_days) <= max(days):
        end = cutoff + dt.timedelta(days=fold_days)
        inside = sum(cutoff < d <= end for d in days)
        if inside >= min_rows:
            found.append((fold, cutoff, sum(d <= cutoff for d in days), inside))
        cutoff, fold = end, fold + 1
    return found


def test_fold_grid(spark):
    rows, cases = made_up_cases(spark)
    for fold_days, min_train_days in ((14, 40), (21, 63)):
        folds = val.walk_forward_folds(cases, fold_days, min_train_days).orderBy("fold").collect()
        want = expected_folds([r[3] for r in rows], fold_days, min_train_days)
        assert want and [(r["fold"], r["cutoff"], r["n_train"], r["n_val"]) for r in folds] == want
    assert val.walk_forward_folds(cases, 14, 40, val_start_date=max(r[3] for r in rows)).count() == 0


def test_fold_errors_follow_the_noise(spark):
    _, cases = made_up_cases(spark)
    folds = val.walk_forward_folds(cases, 14, 60)
    errs, res = val.walk_forward_cv(cases, folds, fold_days=14, min_train_days=60)
    assert errs.count() == folds.count() > 2
    assert 0.8 < errs.agg(F.avg("mae")).first()[0] < 2
    assert res.join(folds, ["stat", "fold"]).where(F.col("game_date") <= F.col("cutoff")).count() == 0
    _, exact = made_up_cases(spark, noise=0)
    errs, _ = val.walk_forward_cv(exact, val.walk_forward_folds(exact, 14, 60), fold_days=14, min_train_days=60)
    assert errs.agg(F.max("mae")).first()[0] < 1e-6


def test_features_ignore_later_games(spark):
    root = data_dir("sf0.001")
    base = fq.feature_matrix(spark, root)
    from formcast.plans.common import reader
    wh = reader(spark, root)
    games = wh["games"]
    cut = dt.date(2024, 1, 1)
    late = games.where(F.col("game_date") > F.lit(cut)).select("game_id")
    logs = wh["player_game_logs"]
    changed = (logs.join(late.withColumn("_late", F.lit(True)), "game_id", "left")
               .withColumn("pts", F.when(F.col("_late"), F.lit(99)).otherwise(F.col("pts"))).drop("_late"))
    other = ft.build_features(changed, games, wh["team_game_logs"], fq.latest_game_date(games))
    cols = [c for c in ft.FEATURE_COLUMNS if c not in ft.STATS]

    def early(df):
        return df.where(F.col("game_date") <= F.lit(cut)).select(*cols)

    assert early(base).exceptAll(early(other)).count() == 0


def test_features_independent_of_partitioning(spark):
    root = data_dir("sf0.001")
    from formcast.plans.common import reader
    wh = reader(spark, root)
    games = wh["games"]
    a = ft.build_features(wh["player_game_logs"], games, wh["team_game_logs"])
    b = ft.build_features(wh["player_game_logs"].repartition(13, "pts"), games.repartition(3),
                          wh["team_game_logs"].repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_no_python_udf_in_feature_plan(spark):
    df = fq.feature_matrix(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window [" in plan or "Window" in plan


def test_repeated_backfill_changes_nothing(spark):
    root = data_dir("sf0.001")
    wh = writer(spark, root, "twice")
    iq.backfill_all(wh)
    first = {t: wh[t].collect() for t in ("games", "player_game_logs", "team_game_logs", "players")}
    iq.backfill_all(wh)
    for t, rows in first.items():
        again = wh[t]
        assert again.count() == len(rows)
        assert again.exceptAll(spark.createDataFrame(rows, schemas.TABLES[t])).count() == 0
        keys = schemas.KEYS[t]
        assert again.select(*keys).distinct().count() == len(rows)


@pytest.mark.parametrize("name", ["rolling_means", "season_means", "rest_days", "build_features"])
def test_odd_tables_run(spark, name):
    root = data_dir("sf0.001").replace("sf0.001", "odd")
    df = getattr(fq, name)(spark, root)
    assert df.count() >= 0
