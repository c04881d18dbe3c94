"""Feature queries over a warehouse folder.

Each function takes ``(spark, root)`` and returns a lazy DataFrame; the
``*_SQL`` constants state the same results in plain SQL over the tables (views
named as the tables), used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import features as ft
from formcast.plans.common import as_date, latest_game_date, reader, timeline_tasks, writer
from formcast.sources.tables import write_partitioned

# Shared SQL prefix: games up to the default cut-off, and the logs joined to them.
_LOGS_AS_OF_SQL = """
WITH g AS (SELECT * FROM games WHERE game_date <= (SELECT max(game_date) FROM games)),
pl AS (
  SELECT l.player_id, l.game_id, l.team_id, g.game_date, g.season,
         CASE WHEN l.team_id = g.home_team_id THEN 1 ELSE 0 END AS is_home,
         CASE WHEN l.team_id = g.home_team_id THEN g.away_team_id ELSE g.home_team_id END AS opp_team_id,
         l.min, l.pts, l.reb, l.ast, l.fg3m, l.fga
  FROM player_game_logs l JOIN g ON l.game_id = g.game_id
),
tl AS (
  SELECT t.team_id, t.game_id, t.def_rating, t.pace FROM team_game_logs t
  WHERE t.game_id IN (SELECT game_id FROM g)
)
"""

SEASON_LABELS_SQL = """
SELECT game_id, game_date,
       CAST(y AS VARCHAR) || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS season_label,
       (CAST(y AS VARCHAR) || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0')) = season AS matches
FROM (SELECT *, year(game_date) - CASE WHEN month(game_date) >= 10 THEN 0 ELSE 1 END AS y FROM games)
"""

GAME_SIDES_SQL = """
SELECT home_team_id AS team_id, game_id, game_date, season, 1 AS is_home, away_team_id AS opp_team_id FROM games
UNION ALL
SELECT away_team_id AS team_id, game_id, game_date, season, 0 AS is_home, home_team_id AS opp_team_id FROM games
"""

DEFENSE_FORM_SQL = f"""
WITH scored AS (
  SELECT game_id, team_id, sum(pts) AS pts, sum(reb) AS reb, sum(ast) AS ast, sum(fg3m) AS fg3m FROM player_game_logs GROUP BY ALL
)
SELECT s.team_id, s.game_id, s.game_date, s.season, s.opp_team_id, {", ".join(
    f"avg(o.{c}) OVER (PARTITION BY s.team_id ORDER BY s.game_date, s.game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS allowed10_{c}"
    for c in ("pts", "reb", "ast", "fg3m"))}
FROM ({GAME_SIDES_SQL}) s LEFT JOIN scored o ON o.game_id = s.game_id AND o.team_id = s.opp_team_id
"""

PLAYER_LOGS_AS_OF_SQL = _LOGS_AS_OF_SQL + "SELECT * FROM pl"

TEAM_LOGS_AS_OF_SQL = _LOGS_AS_OF_SQL + "SELECT * FROM tl"

_ROLL = ", ".join(
    f"avg({c}) OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS roll{n}_{c}"
    for n in (5, 10) for c in ("pts", "min", "fga", "reb", "ast", "fg3m"))

ROLLING_MEANS_SQL = _LOGS_AS_OF_SQL + f"SELECT player_id, game_id, {_ROLL} FROM pl"

_SEASON_W = "OVER (PARTITION BY player_id, season ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_SEASON = ", ".join(f"avg({c}) {_SEASON_W} AS season_avg_{c}" for c in ("pts", "min", "reb", "ast", "fg3m"))

SEASON_MEANS_SQL = _LOGS_AS_OF_SQL + f"""
SELECT player_id, game_id, {_SEASON},
       CAST(count(pts) {_SEASON_W} AS INTEGER) AS games_played_season,
       CASE WHEN count(pts) {_SEASON_W} < 10 THEN 1 ELSE 0 END AS is_cold_start
FROM pl
"""

_REST = """
CASE WHEN gap IS NULL THEN NULL WHEN gap > 7 THEN 7 ELSE gap END
"""

REST_DAYS_SQL = _LOGS_AS_OF_SQL + f"""
SELECT player_id, game_id, CAST({_REST} AS INTEGER) AS rest_days,
       CASE WHEN gap = 1 THEN 1 ELSE 0 END AS is_back_to_back
FROM (SELECT *, date_diff('day', lag(game_date) OVER (PARTITION BY player_id ORDER BY game_date, game_id), game_date) AS gap FROM pl)
"""

GAMES_PLAYED_SQL = _LOGS_AS_OF_SQL + f"""
SELECT player_id, game_id, season,
       CAST(count(pts) {_SEASON_W} AS INTEGER) AS games_played_season,
       CASE WHEN count(pts) {_SEASON_W} < 10 THEN 1 ELSE 0 END AS is_cold_start
FROM pl
"""

MATCHUP_CONTEXT_SQL = _LOGS_AS_OF_SQL + "SELECT player_id, game_id, team_id, is_home, opp_team_id FROM pl"

OPPONENT_FEATURES_SQL = _LOGS_AS_OF_SQL + """
SELECT pl.player_id, pl.game_id, pl.opp_team_id,
       tl.def_rating AS opp_def_rating_roll10, tl.pace AS opp_pace_roll10
FROM pl LEFT JOIN tl ON tl.team_id = pl.opp_team_id AND tl.game_id = pl.game_id
"""

_LAG_GAP = "date_diff('day', lag(game_date) OVER (PARTITION BY player_id ORDER BY game_date, game_id), game_date)"

_FEATURES_CTE = _LOGS_AS_OF_SQL + f""",
po AS (
  SELECT pl.*, tl.def_rating AS opp_def_rating_roll10, tl.pace AS opp_pace_roll10
  FROM pl LEFT JOIN tl ON tl.team_id = pl.opp_team_id AND tl.game_id = pl.game_id
),
fm AS (
  SELECT player_id, game_id, game_date, season,
    {", ".join(f"avg({c}) OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS roll{n}_{c}" for c in ("pts", "min", "fga", "reb", "ast", "fg3m") for n in (5, 10))},
    {", ".join(f"avg({c}) {_SEASON_W} AS season_avg_{c}" for c in ("pts", "min", "reb", "ast", "fg3m"))},
    CAST(count(pts) {_SEASON_W} AS INTEGER) AS games_played_season,
    CAST(CASE WHEN {_LAG_GAP} > 7 THEN 7 ELSE {_LAG_GAP} END AS INTEGER) AS rest_days,
    CASE WHEN {_LAG_GAP} = 1 THEN 1 ELSE 0 END AS is_back_to_back,
    is_home, opp_def_rating_roll10, opp_pace_roll10,
    CASE WHEN count(pts) {_SEASON_W} < 10 THEN 1 ELSE 0 END AS is_cold_start,
    pts, reb, ast, fg3m
  FROM po
)
"""

BUILD_FEATURES_SQL = _FEATURES_CTE + "SELECT * FROM fm"

COMPLETE_CASES_SQL = _FEATURES_CTE + """
SELECT 'pts' AS stat, player_id, game_id, game_date, pts AS y, roll5_pts AS roll5_s, roll10_pts AS roll10_s,
       season_avg_pts AS season_avg_s, roll5_min, roll10_min, season_avg_min, roll5_fga, roll10_fga,
       games_played_season, rest_days, is_back_to_back, is_home, opp_def_rating_roll10, opp_pace_roll10, is_cold_start
FROM fm
WHERE pts IS NOT NULL AND roll5_pts IS NOT NULL AND roll10_pts IS NOT NULL AND season_avg_pts IS NOT NULL
  AND roll5_min IS NOT NULL AND roll10_min IS NOT NULL AND season_avg_min IS NOT NULL
  AND roll5_fga IS NOT NULL AND roll10_fga IS NOT NULL
  AND rest_days IS NOT NULL AND opp_def_rating_roll10 IS NOT NULL AND opp_pace_roll10 IS NOT NULL
"""

STAT_FEATURE_SET_SQL = _FEATURES_CTE + " UNION ALL ".join(f"""
SELECT '{s}' AS stat, player_id, game_id, game_date, {s} AS y, roll5_{s} AS roll5_s, roll10_{s} AS roll10_s,
       season_avg_{s} AS season_avg_s, roll5_min, roll10_min, season_avg_min,
       {"roll5_fga, roll10_fga" if s == "pts" else "CAST(NULL AS DOUBLE) AS roll5_fga, CAST(NULL AS DOUBLE) AS roll10_fga"},
       games_played_season, rest_days, is_back_to_back, is_home, opp_def_rating_roll10, opp_pace_roll10, is_cold_start
FROM fm""" for s in ("pts", "reb", "ast", "fg3m"))

FEATURE_PROFILE_SQL = _FEATURES_CTE + """
SELECT column_name, (SELECT count(*) FROM fm) AS n_rows, (SELECT count(DISTINCT player_id) FROM fm) AS n_players,
       round(missing / (SELECT count(*) FROM fm), 3) AS missing_frac
FROM (UNPIVOT (SELECT """ + ", ".join(
    f"sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)::DOUBLE AS {c}" for c in ft.FEATURE_COLUMNS) + """ FROM fm)
      ON COLUMNS(*) INTO NAME column_name VALUE missing)
"""

BASELINE_MAE_SQL = _FEATURES_CTE + " UNION ALL ".join(f"""
SELECT '{s}' AS stat, avg(abs({s} - season_avg_{s})) AS season_avg_mae, count(abs({s} - season_avg_{s})) AS n_season_avg,
       avg(abs({s} - roll10_{s})) AS roll10_mae, count(abs({s} - roll10_{s})) AS n_roll10,
       count(abs({s} - season_avg_{s})) < 100 OR count(abs({s} - roll10_{s})) < 100 AS low_sample
FROM fm""" for s in ("pts", "reb", "ast", "fg3m"))


def _inputs(spark: SparkSession, root: str, as_of=None):
    wh = reader(spark, root)
    games = wh["games"]
    as_of = as_date(as_of) or latest_game_date(games)
    return wh, games, as_of


def season_labels(spark: SparkSession, root: str) -> DataFrame:
    from formcast.functions.columns import season_label
    from pyspark.sql import functions as F
    games = reader(spark, root)["games"]
    label = season_label("game_date")
    return games.select("game_id", "game_date", label.alias("season_label"),
                        (label == F.col("season")).alias("matches"))


def game_sides(spark: SparkSession, root: str) -> DataFrame:
    return ft.game_sides(reader(spark, root)["games"])


def player_logs_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh, games, as_of = _inputs(spark, root, as_of)
    return ft.player_logs_as_of(wh["player_game_logs"], games, as_of)


def team_logs_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh, games, as_of = _inputs(spark, root, as_of)
    return ft.team_logs_as_of(wh["team_game_logs"], games, as_of)


def _timelines(spark: SparkSession, root: str, as_of) -> tuple[DataFrame, int | None]:
    """The logs as of a date and the number of tasks that their timelines are dealt to."""
    return player_logs_as_of(spark, root, as_of), timeline_tasks(reader(spark, root)["player_game_logs"])


def rolling_means(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ft.rolling_means(*_timelines(spark, root, as_of))


def season_means(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ft.season_means(*_timelines(spark, root, as_of))


def rest_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ft.rest_days(*_timelines(spark, root, as_of))


def games_played(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ft.games_played(*_timelines(spark, root, as_of))


def matchup_context(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ft.matchup_context(player_logs_as_of(spark, root, as_of))


def opponent_features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ft.opponent_features(player_logs_as_of(spark, root, as_of), team_logs_as_of(spark, root, as_of))


def feature_matrix(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The feature matrix as a lazy plan (not written)."""
    wh, games, as_of = _inputs(spark, root, as_of)
    logs = wh["player_game_logs"]
    return ft.build_features(logs, games, wh["team_game_logs"], as_of, partitions=timeline_tasks(logs))


def build_features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Build the feature matrix and write it as the ``features`` table,
    partitioned by season; returns the written table."""
    feats = feature_matrix(spark, root, as_of)
    wh = writer(spark, root, "features")
    path = f"{wh.root}/features"
    write_partitioned(feats, path, ["season"])
    return spark.read.parquet(path).select(*ft.FEATURE_COLUMNS)


def defense_form(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """What each team allowed its opponents over its previous 10 games."""
    wh = reader(spark, root)
    return ft.defense_form(wh["player_game_logs"], wh["games"], as_date(as_of))


def complete_cases(spark: SparkSession, root: str, stat: str = "pts", as_of=None) -> DataFrame:
    return ft.complete_cases(feature_matrix(spark, root, as_of), stat)


def stat_feature_set(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each stat's target and model inputs for every feature row, stacked."""
    return ft.stat_feature_set(feature_matrix(spark, root, as_of))


def feature_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ft.feature_profile(feature_matrix(spark, root, as_of))


def baseline_mae(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ft.baseline_mae(feature_matrix(spark, root, as_of))
