"""Reports on stored predictions against SQL and on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formcast.operators import features as ft
from formcast.operators import ingest as ing
from formcast.operators import reports as rp
from formcast.operators.accuracy import accuracy_over_time, calibration_check
from formcast.plans import accuracy, ingest
from formcast.plans.common import writer
from tests.compare import assert_same_rows
from tests.conftest import data_dir

DAY = dt.date(2025, 1, 5)
LOGS = "player_id long, game_id string, team_id long, min double, pts int, reb int, ast int, fg3m int, fga int"
PREDICTIONS = ("prediction_date date, model_run_id long, player_id long, game_id string, predicted_pts double, predicted_reb double, "
               "predicted_ast double, predicted_fg3m double, actual_pts int")


@pytest.mark.parametrize("name", ["accuracy_over_time", "calibration_check"])
def test_matches_sql(spark, duck, sf001, name):
    columns = getattr(accuracy, name)(spark, sf001)
    assert columns.count() > 0
    assert_same_rows(columns, duck, getattr(accuracy, f"{name.upper()}_SQL"), tol=2e-6)  # both sides are rounded to 6 places


def test_errors_count_only_known_pairs(spark):
    games = spark.createDataFrame([(f"g{i}", DAY + dt.timedelta(i), "2024-25", 1, 2) for i in range(3)],
                                  "game_id string, game_date date, season string, home_team_id long, away_team_id long")
    logs = spark.createDataFrame([(7, "g0", 1, 30.0, 10, 4, None, 1, 5), (7, "g1", 1, 30.0, 20, None, 6, 1, 5)], LOGS)
    predictions = spark.createDataFrame([(DAY, 1, 7, "g0", 13.0, 5.0, 2.0, float("nan"), None), (DAY, 1, 7, "g1", 18.0, 5.0, None, None, 21),
                                         (DAY, 1, 7, "g2", 9.0, 9.0, 9.0, 9.0, None)], PREDICTIONS)
    found = {r.stat: r for r in accuracy_over_time(predictions, logs, games).collect()}
    assert set(found) == {"pts", "reb"}
    assert (found["pts"].n, found["pts"].mae, found["pts"].bias, found["pts"].n_roll10, found["pts"].roll10_mae) == (2, 3.0, 0.0, 1, 11.0)
    assert (found["reb"].n, found["reb"].bias, found["reb"].n_roll10, found["reb"].roll10_mae) == (1, -1.0, 0, None)


def test_calibration_always_has_every_stat_and_level(spark):
    fits = spark.createDataFrame([(s, None if s == "ra" else 0.0, None if s == "ra" else 10.0) for s in rp.ALL_STATS],
                                 "stat string, residual_mean double, residual_std double")
    logs = spark.createDataFrame([(p, "g", 1, 9.0, 20 + 8 * p, 1, 1, None, 1) for p in range(3)], LOGS)
    predictions = spark.createDataFrame([(DAY, 1, p, "g", 20.0, 1.0, 1.0, 1.0, None) for p in range(3)], PREDICTIONS)
    found = {(r.stat, r.level): r for r in calibration_check(predictions, logs, fits).collect()}
    assert len(found) == 24
    assert [round(found["pts", level].coverage) for level in (50, 80, 95)] == [33, 67, 100]
    assert found["fg3m", 50].n == 0 and found["fg3m", 50].coverage is None and found["fg3m", 50].observed_std is None
    assert found["ra", 95].n == 3 and found["ra", 95].coverage is None and found["ra", 95].observed_std == 0


def test_after_an_upsert_only_unloadable_rows_differ(spark):
    wh = writer(spark, data_dir("sf0.001"), "reconcile")
    merged = ing.merge_feeds(ing.normalize(wh["box_scores"])).checkpoint()
    assert ing.reconcile(merged, wh["player_game_logs"]).where("loadable").count() > 0
    ingest.load_games_and_logs(wh, wh["box_scores"])
    left = ing.reconcile(merged, wh["player_game_logs"]).checkpoint()
    assert left.where("loadable").count() == 0


def test_series_without_a_line_uses_the_prediction_then_the_mean(spark):
    # Made-up lines: one repeated, one of 0 with a prediction, one of 0 without.
    lines = spark.createDataFrame([(1, "pts", 15.5, None), (1, "pts", 15.5, None), (1, "pr", 0.0, None), (2, "reb", 0.0, None)],
                                  "player_id long, stat string, line double, opp_team_id long")
    history = spark.createDataFrame([(p, i, DAY + dt.timedelta(i), f"g{i}", 9, 10 * i, i, 0, 0) for p in (1, 2) for i in (1, 2)],
                                    "player_id long, rn int, game_date date, game_id string, opp_team_id long, pts int, reb int, ast int, fg3m int")
    slate = spark.createDataFrame([(5, 1, "x", 12.0, 3.0, 1.0, 0.0), (6, 1, "x", 14.0, 4.0, 1.0, 0.0)],
                                  "model_run_id long, player_id long, game_id string, predicted_pts double, predicted_reb double, predicted_ast double, predicted_fg3m double")
    found = rp.recent_series(lines, history, rp.combo_predictions(slate), 5).collect()
    assert sorted((r.player_id, r.stat, r.game_id, r.value, r.reference, r.above) for r in found) == sorted(
        [(1, "pts", "g1", 10, 15.5, False), (1, "pts", "g2", 20, 15.5, True)] * 2
        + [(1, "pr", "g1", 11, 18.0, False), (1, "pr", "g2", 22, 18.0, True), (2, "reb", "g1", 1, 1.5, False), (2, "reb", "g2", 2, 1.5, True)])


def test_defense_form_keeps_the_place_of_games_without_values(spark):
    games = spark.createDataFrame([(f"g{i}", DAY + dt.timedelta(i), "2024-25", 1, 2) for i in range(4)],
                                  "game_id string, game_date date, season string, home_team_id long, away_team_id long")
    logs = spark.createDataFrame([(7, "g0", 2, 30.0, 10, 4, 1, 1, 5), (8, "g0", 2, 30.0, 5, None, 1, 1, 5), (7, "g1", 2, 0.0, None, None, None, None, None),
                                  (7, "g2", 2, 9.0, 40, 1, 1, 1, 1)], LOGS)
    found = ft.defense_form(logs, games, window=2).where(F.col("team_id") == 1).orderBy("game_id").collect()
    assert [r.allowed2_pts for r in found] == [None, 15.0, 15.0, 40.0]
