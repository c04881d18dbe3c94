"""The chunked timeline windows equal the plain per-player windows for any chunk size.

Small chunks force a game's 10-game frame, rest gap and season sums to reach
back across many earlier chunks (halo and carry rows); a huge chunk holds each
player's whole timeline in one group.
"""

import os

import duckdb
import pytest

from formcast.operators import features as ft
from formcast.plans import features as q
from formcast.plans.common import latest_game_date, reader
from tests.compare import assert_same_rows
from tests.conftest import TABLES, data_dir


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _features(spark, folder, chunk_days, materialize=True):
    wh = reader(spark, folder)
    games = wh["games"]
    base = ft.logs_in_context(wh["player_game_logs"], games, wh["team_game_logs"], latest_game_date(games))
    return ft.timeline_features(base, chunk_days, materialize=materialize).select(*ft.FEATURE_COLUMNS)


@pytest.mark.parametrize("chunk_days", [1, 7, 100000])
def test_chunk_size_does_not_change_features(spark, sf001, duck, chunk_days):
    assert_same_rows(_features(spark, sf001, chunk_days), duck, q.BUILD_FEATURES_SQL)


@pytest.mark.parametrize("chunk_days", [3, 91])
def test_odd_tables(spark, chunk_days):
    odd = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    assert_same_rows(_features(spark, odd, chunk_days, materialize=False), _duck(odd), q.BUILD_FEATURES_SQL)


def test_repeated_log_rows(spark):
    # Made-up logs of one player: a game delivered twice (a full copy), NULL
    # points, a season break and a long rest.
    games = spark.createDataFrame(
        [("g1", "2024-04-01", "2023-24", 1, 2), ("g2", "2024-04-02", "2023-24", 2, 1),
         ("g3", "2024-04-20", "2023-24", 1, 3), ("g4", "2024-10-25", "2024-25", 3, 1),
         ("g5", "2024-10-26", "2024-25", 1, 2)],
        "game_id string, game_date string, season string, home_team_id long, away_team_id long",
    ).selectExpr("game_id", "CAST(game_date AS DATE) AS game_date", "season", "home_team_id", "away_team_id")
    cols = ("player_id long, game_id string, team_id long, min double, pts int, reb int, ast int, "
            "fga int, fg3m int")
    logs = spark.createDataFrame(
        [(7, "g1", 1, 30.0, 10, 5, 2, 8, 1), (7, "g2", 1, 20.0, None, 3, 1, 6, 0),
         (7, "g2", 1, 20.0, None, 3, 1, 6, 0), (7, "g3", 1, 25.0, 20, 7, 3, 12, 2),
         (7, "g4", 1, 31.0, 14, 2, 5, 9, 3), (7, "g5", 1, 0.0, None, None, None, None, None)], cols)
    team_logs = spark.createDataFrame([], "team_id long, game_id string, def_rating double, pace double")
    for chunk_days in (1, 2, 1000):
        base = ft.logs_in_context(logs, games, team_logs)
        rows = sorted(ft.timeline_features(base, chunk_days).select(
            "game_id", "roll5_pts", "season_avg_pts", "games_played_season", "rest_days",
            "is_back_to_back").collect(), key=lambda r: (r["game_id"], str(r["roll5_pts"])))
        got = [tuple(r) for r in rows]
        assert got == [
            ("g1", None, None, 0, None, 0),
            ("g2", 10.0, 10.0, 1, 1, 1),
            ("g2", 10.0, 10.0, 1, 0, 0),
            ("g3", 10.0, 10.0, 1, 7, 0),
            ("g4", 15.0, None, 0, 7, 0),
            ("g5", 14.666666666666666, 14.0, 1, 1, 1),
        ], chunk_days


def _brute_force(rows):
    """Per-row window features computed directly from each player's ordered games."""
    out = []
    by_player = {}
    for r in rows:
        by_player.setdefault(r["player_id"], []).append(r)
    for games in by_player.values():
        games.sort(key=lambda r: (r["game_date"], r["game_id"]))
        for i, r in enumerate(games):
            def mean(vals):
                vals = [v for v in vals if v is not None]
                return round(sum(vals) / len(vals), 9) if vals else None
            before = games[max(0, i - 10):i]
            same = [g for g in games[:i] if g["season"] == r["season"]]
            gap = (r["game_date"] - games[i - 1]["game_date"]).days if i else None
            rest = None if gap is None else min(gap, 7)
            out.append((r["player_id"], r["game_id"], mean([g["pts"] for g in before[-5:]]),
                        mean([g["min"] for g in before]), mean([g["min"] for g in same]),
                        sum(g["pts"] is not None for g in same), rest, 1 if rest == 1 else 0))
    return sorted(out, key=str)


def test_random_timelines_match_brute_force(spark):
    import datetime as dt
    import random

    rng = random.Random(7)
    # Made-up timelines: three players, irregular gaps, NULL measures, a few
    # copied rows, and season labels that change mid-timeline.
    rows = []
    for player in (1, 2, 3):
        day = dt.date(2023, 1, 1)
        for k in range(rng.randint(20, 60)):
            day += dt.timedelta(days=rng.choice([1, 1, 2, 3, 9, 40]))
            row = {"player_id": player, "game_id": f"{player}-{k:03d}", "game_date": day,
                   "season": f"s{day.year if day.month >= 7 else day.year - 1}",
                   "pts": rng.choice([None, 0, 3, 11, 24]),
                   "min": rng.choice([None, 0.0, 12.5, 30.25, 36.1])}
            rows.append(row)
            if rng.random() < 0.08:
                rows.append(dict(row))
    schema = ("player_id long, game_id string, game_date date, season string, pts int, min double, "
              "team_id long, is_home int, opp_team_id long, opp_def_rating_roll10 double, "
              "opp_pace_roll10 double, reb int, ast int, fg3m int, fga int")
    base = spark.createDataFrame(
        [(r["player_id"], r["game_id"], r["game_date"], r["season"], r["pts"], r["min"],
          1, 1, 2, None, None, None, None, None, None) for r in rows], schema)
    want = _brute_force(rows)
    for chunk_days in (1, 5, 30, 400):
        got = ft.timeline_features(base, chunk_days, materialize=False).select(
            "player_id", "game_id", "roll5_pts", "roll10_min", "season_avg_min", "games_played_season",
            "rest_days", "is_back_to_back").collect()
        got = sorted(((r[0], r[1], None if r[2] is None else round(r[2], 9),
                       None if r[3] is None else round(r[3], 9), None if r[4] is None else round(r[4], 9),
                       r[5], r[6], r[7]) for r in got), key=str)
        assert got == want, chunk_days


def test_rows_are_moved_once_with_the_columns_in_use(spark):
    # Made-up games of one player.
    base = spark.range(30).selectExpr(
        "7L AS player_id", "concat('g', id) AS game_id", "date_add(DATE'2024-01-01', CAST(id AS INT)) AS game_date", "'2023-24' AS season",
        *[f"CAST(id AS {t}) AS {c}" for c, t in (("pts", "INT"), ("min", "DOUBLE"), ("reb", "INT"), ("ast", "INT"), ("fg3m", "INT"), ("fga", "INT"))])
    for query, unused in ((ft.rest_days, "pts"), (ft.season_means, "fga"), (ft.rolling_means, "season")):
        plan = query(base)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1, query.__name__
        below = plan.split("Exchange")[1]
        assert f"AS {unused}#" not in below and "AS _w" not in below, query.__name__
