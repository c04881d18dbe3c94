"""Worked edge cases on small made-up rows (ids and values are invented for the test)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from formcast import schemas
from formcast.functions.columns import normal_cdf, season_label
from formcast.operators import features as ft
from formcast.operators import ingest as ing
from formcast.operators import registry as reg
from formcast.operators import reports as rp

D = dt.date


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def log_row(player, game, team, minutes, pts):
    return (player, game, team, minutes, pts, 5, 3, 1, 0, 1, 4, 9, 1, 3, 1, 2, 0)


def test_one_player_windows(spark):
    dates = [(D(2022, 4, 1), "2021-22", 10), (D(2022, 4, 2), "2021-22", 20), (D(2022, 4, 5), "2021-22", None),
             (D(2022, 4, 7), "2021-22", 30), (D(2022, 10, 20), "2022-23", 40), (D(2022, 10, 21), "2022-23", 0),
             (D(2022, 10, 25), "2022-23", 12)]
    games = frame(spark, schemas.GAMES, [(f"g{i}", d, s, 1, 2) for i, (d, s, _) in enumerate(dates)])
    logs = frame(spark, schemas.PLAYER_GAME_LOGS, [log_row(7, f"g{i}", 1, 30.0, p) for i, (_, _, p) in enumerate(dates)])
    tl = frame(spark, schemas.TEAM_GAME_LOGS, [])
    out = {r["game_id"]: r for r in ft.build_features(logs, games, tl).collect()}
    want = [(None, None, 0, None, 0), (10, 10, 1, 1, 1), (15, 15, 2, 3, 0), (15, 15, 2, 2, 0),
            (20, None, 0, 7, 0), (25, 40, 1, 1, 1), (22.5, 20, 2, 4, 0)]
    for i, (roll5, savg, gps, rest, b2b) in enumerate(want):
        r = out[f"g{i}"]
        assert r["roll5_pts"] == roll5 and r["season_avg_pts"] == savg
        assert (r["games_played_season"], r["rest_days"], r["is_back_to_back"], r["is_cold_start"]) == (gps, rest, b2b, 1)


def test_season_labels(spark):
    df = spark.createDataFrame([(D(2024, 9, 30),), (D(2024, 10, 1),), (D(1999, 12, 31),)], "d date")
    assert [r[0] for r in df.select(season_label("d")).collect()] == ["2023-24", "2024-25", "1999-00"]


def feed_row(player, game, team, matchup, pts, season_type="Regular Season", ingested=dt.datetime(2026, 1, 2)):
    vals = [30.0, pts] + [1.0] * 12
    return (player, game, team, "2026-01-01T00:00:00", "2025-26", matchup, *vals, season_type, ingested)


def test_neutral_site_game_is_dropped_and_counted(spark):
    box = frame(spark, schemas.BOX_SCORES, [
        feed_row(1, "0062400001", 10, "AAA @ BBB", 10.0), feed_row(2, "0062400001", 20, "BBB @ AAA", 12.0),
        feed_row(3, "0022500001", 10, "AAA vs. BBB", 8.0), feed_row(4, "0022500001", 20, "BBB @ AAA", 9.0)])
    games = ing.derive_games(ing.merge_feeds(ing.normalize(box)))
    assert [r["game_id"] for r in games.collect()] == ["0022500001"]
    dropped = {r["prefix"]: r["dropped"] for r in ing.dropped_games(box, games).collect()}
    assert dropped == {"00624": 1}


def test_regular_season_row_wins(spark):
    box = frame(spark, schemas.BOX_SCORES, [
        feed_row(1, "0022500001", 10, "AAA vs. BBB", 30.0, "Playoffs", dt.datetime(2026, 1, 5)),
        feed_row(1, "0022500001", 10, "AAA vs. BBB", 10.0, "Regular Season", dt.datetime(2026, 1, 2))])
    [row] = ing.merge_feeds(ing.normalize(box)).collect()
    assert row["pts"] == 10 and row["season_type"] == "Regular Season"


def test_hit_rates_divide_by_games_present(spark):
    hist = spark.createDataFrame(
        [(7, f"g{i}", i + 1, D(2026, 1, 10 - i), "2025-26", 3, v, 1, 1, 1, 10, 30.0)
         for i, v in enumerate([10, 20, None, 30])],
        "player_id long, game_id string, rn int, game_date date, season string, opp_team_id long, pts int, "
        "reb int, ast int, fg3m int, fga int, minutes double")
    lines = frame(spark, schemas.PROP_LINES, [(7, "pts", 20.0, None)])
    [r] = rp.hit_rates(lines, hist).collect()
    assert r["l5"] == 25.0 and r["szn"] == 25.0 and r["h2h"] is None


def test_combo_missing_parts(spark):
    slate = spark.createDataFrame([(1, 7, "g", 20.0, None, 3.0, 1.0)],
                                  "model_run_id long, player_id long, game_id string, predicted_pts double, "
                                  "predicted_reb double, predicted_ast double, predicted_fg3m double")
    preds = {r["stat"]: r["predicted"] for r in rp.combo_predictions(slate).collect()}
    assert preds["pr"] is None and preds["pa"] == 23.0
    hist = spark.createDataFrame([(7, "g", 20, None, 3, 1)], "player_id long, game_id string, pts int, reb int, ast int, fg3m int")
    actual = {r["stat"]: r["value"] for r in rp.combo_actuals(hist).collect()}
    assert actual["pr"] == 20 and actual["reb"] == 0


def test_residual_fit_needs_30(spark):
    rows = [(i, 1, 7, f"g{i}", D(2026, 1, 1), 10.0, None, None, None, 9 if i < 15 else 11) for i in range(30)]
    preds = frame(spark, schemas.PREDICTIONS, rows)
    [r] = reg.residual_fit(preds).collect()
    assert (r["n"], round(r["residual_mean"], 9), round(r["residual_std"], 9)) == (30, 0.0, 1.0)
    [r] = reg.residual_fit(preds.where("prediction_id > 0")).collect()
    assert r["residual_mean"] == 0.0 and r["residual_std"] is None


def test_combo_deviation_adds_variances(spark):
    params = spark.createDataFrame([("pts", 1, 0.5, 3.0), ("reb", 2, 0.25, 4.0)],
                                   "stat string, run_id long, residual_mean double, residual_std double")
    out = {r["stat"]: r for r in reg.combo_residuals(params).collect()}
    assert out["pr"]["residual_std"] == 5.0 and out["pr"]["residual_mean"] == 0.75
    assert out["pra"]["residual_std"] is None


def test_over_under_probabilities(spark):
    lines = frame(spark, schemas.PROP_LINES, [(7, "pts", 20.0, None)])
    preds = spark.createDataFrame([(1, 7, "g", "pts", 20.0)],
                                  "model_run_id long, player_id long, game_id string, stat string, predicted double")
    for mean, want in ((1.0, (0.5793, 0.4207, 0.0793, "Over")), (0.0, (0.5, 0.5, 0.0, "Under"))):
        resid = spark.createDataFrame([("pts", mean, 5.0)], "stat string, residual_mean double, residual_std double")
        [r] = reg.over_under(lines, preds, resid).collect()
        assert (r["p_over"], r["p_under"], r["edge"], r["lean"]) == want


def test_normal_cdf_accuracy(spark):
    xs = [i / 10.0 for i in range(-80, 81)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(normal_cdf("x")).collect()]
    for x, p in zip(xs, got):
        assert abs(p - 0.5 * math.erfc(-x / math.sqrt(2))) < 1e-7
