"""Universe, scoring-row, report and registry queries over a warehouse folder.

Each function takes ``(spark, root)`` and returns a DataFrame for every player,
line or stat at once. The ``*_SQL`` constants restate each result in SQL over
the tables, with the same default dates, for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import ALL_STATS, COMBOS
from formcast.operators import features as ft
from formcast.operators import ingest as ing
from formcast.operators import registry as reg
from formcast.operators import reports as rp
from formcast.operators import universe as uv
from formcast.plans.common import as_date, latest_game_date, next_slate_date, reader
from formcast.plans.features import _FEATURES_CTE, _LOGS_AS_OF_SQL

# ------------------------------------------------------------------ SQL checks

_LATEST = "(SELECT max(game_date) FROM games)"
_TODAY = "(SELECT min(game_date) FROM schedule_feed WHERE game_status = 'Scheduled')"
_YESTERDAY = f"(SELECT CAST({_TODAY} AS DATE) - 1)"
_SLATE_DAY = "(SELECT max(prediction_date) FROM predictions)"


def _features_cte(as_of_sql: str) -> str:
    return _FEATURES_CTE.replace(_LATEST, as_of_sql, 1)


def _logs_cte(as_of_sql: str) -> str:
    return _LOGS_AS_OF_SQL.replace(_LATEST, as_of_sql, 1)


def _universe_sql(as_of_sql: str) -> str:
    return f"""
qp AS (
  SELECT player_id, full_name, is_active FROM players WHERE player_id IN (
    SELECT l.player_id FROM player_game_logs l JOIN games gg ON gg.game_id = l.game_id
    WHERE gg.game_date <= {as_of_sql} AND gg.season IN (
      SELECT season FROM (SELECT season, dense_rank() OVER (ORDER BY season DESC) AS r
                          FROM (SELECT DISTINCT season FROM games WHERE game_date <= {as_of_sql})) WHERE r <= 2)
    GROUP BY l.player_id, gg.season HAVING avg(l.min) >= 15)
)"""


SEASON_RANKS_SQL = f"""
SELECT season, CAST(dense_rank() OVER (ORDER BY season DESC) AS INTEGER) AS season_rank
FROM (SELECT DISTINCT season FROM games WHERE game_date <= {_LATEST})
"""

QUALIFYING_PLAYERS_SQL = "WITH " + _universe_sql(_LATEST) + " SELECT * FROM qp"

CURRENT_TEAM_SQL = f"""
SELECT l.player_id, arg_max(l.team_id, (g.game_date, g.game_id)) AS team_id,
       arg_max(g.game_id, (g.game_date, g.game_id)) AS game_id, max(g.game_date) AS game_date
FROM player_game_logs l JOIN games g ON g.game_id = l.game_id
WHERE g.game_date <= {_LATEST} GROUP BY l.player_id
"""

LATEST_TEAM_RATINGS_SQL = f"""
SELECT t.team_id, arg_max_null(t.def_rating, (g.game_date, g.game_id)) AS def_rating,
       arg_max_null(t.pace, (g.game_date, g.game_id)) AS pace
FROM team_game_logs t JOIN games g ON g.game_id = t.game_id
WHERE g.game_date <= {_LATEST} GROUP BY t.team_id
"""

LATEST_FEATURES_SQL = _features_cte(_LATEST) + ", " + _universe_sql(_LATEST) + """
SELECT player_id, game_id, game_date, season, roll10_pts, season_avg_pts, games_played_season
FROM fm WHERE player_id IN (SELECT player_id FROM qp)
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) = 1
"""

_SCHEDULE_SQL = f"""
sch AS (
  SELECT GAME_ID AS game_id, min(HOME_TEAM_ID) AS home_team_id,
         arg_min(VISITOR_TEAM_ID, (HOME_TEAM_ID, VISITOR_TEAM_ID)) AS away_team_id
  FROM schedule_feed WHERE game_date = {_TODAY} GROUP BY GAME_ID
)"""

INFERENCE_FEATURES_SQL = _features_cte(_YESTERDAY) + ", " + _universe_sql(_YESTERDAY) + ", " + _SCHEDULE_SQL + f""",
lf AS (
  SELECT * FROM fm WHERE player_id IN (SELECT player_id FROM qp)
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) = 1
),
ct AS (
  SELECT l.player_id, arg_max(l.team_id, (g.game_date, g.game_id)) AS team_id, max(g.game_date) AS last_date
  FROM player_game_logs l JOIN g ON g.game_id = l.game_id GROUP BY l.player_id
),
sides AS (
  SELECT home_team_id AS team_id, game_id, 1 AS is_home, away_team_id AS opp FROM sch
  UNION ALL SELECT away_team_id, game_id, 0, home_team_id FROM sch
),
ltr AS (
  SELECT t.team_id, arg_max_null(t.def_rating, (g.game_date, g.game_id)) AS d,
         arg_max_null(t.pace, (g.game_date, g.game_id)) AS p
  FROM team_game_logs t JOIN g ON g.game_id = t.game_id GROUP BY t.team_id
)
SELECT lf.player_id, s.game_id, CAST({_TODAY} AS DATE) AS game_date, ct.team_id, s.opp AS opp_team_id, s.is_home,
       CAST(least(date_diff('day', ct.last_date, {_TODAY}), 7) AS INTEGER) AS rest_days,
       CASE WHEN least(date_diff('day', ct.last_date, {_TODAY}), 7) = 1 THEN 1 ELSE 0 END AS is_back_to_back,
       ltr.d AS opp_def_rating_roll10, ltr.p AS opp_pace_roll10, lf.roll10_pts, lf.season_avg_pts
FROM lf JOIN ct ON ct.player_id = lf.player_id JOIN sides s ON s.team_id = ct.team_id
LEFT JOIN ltr ON ltr.team_id = s.opp
"""

_FORM = ("pts", "min", "fga", "reb", "ast", "fg3m")
_THIS_SEASON = f"""(SELECT CAST(y AS VARCHAR) || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0')
  FROM (SELECT year({_TODAY}) - CASE WHEN month({_TODAY}) >= 10 THEN 0 ELSE 1 END AS y))"""
FRESH_INFERENCE_SQL = _logs_cte(_YESTERDAY) + """,
newest AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) AS rn FROM pl),
form AS (
  SELECT player_id, """ + ", ".join(f"avg({c}) FILTER (rn <= {n}) AS roll{n}_{c}" for c in _FORM for n in (5, 10)) + ", " + ", ".join(
    f"avg({c}) FILTER (season = {_THIS_SEASON}) AS season_avg_{c}" for c in _FORM if c != "fga") + f""",
         CAST(count(pts) FILTER (season = {_THIS_SEASON}) AS INTEGER) AS games_played_season
  FROM newest GROUP BY player_id
)
SELECT i.player_id, i.game_id, i.game_date, {_THIS_SEASON} AS season, i.team_id, i.opp_team_id,
       f.* EXCLUDE (player_id), i.rest_days, i.is_back_to_back, i.is_home, i.opp_def_rating_roll10, i.opp_pace_roll10,
       CASE WHEN f.games_played_season < 10 THEN 1 ELSE 0 END AS is_cold_start
FROM ({INFERENCE_FEATURES_SQL}) i JOIN form f ON f.player_id = i.player_id
"""
COVERAGE_SUMMARY_SQL = "WITH " + _universe_sql(_LATEST) + f"""
SELECT (SELECT count(*) FROM qp) AS universe, (SELECT count(*) FROM qp WHERE is_active) AS active,
       (SELECT count(*) FROM qp WHERE NOT is_active) AS inactive, {_SLATE_DAY} AS slate_date,
       (SELECT count(DISTINCT game_id) FROM predictions WHERE prediction_date = {_SLATE_DAY}) AS slate_games,
       (SELECT count(*) FROM predictions WHERE prediction_date = {_SLATE_DAY}) AS slate_rows
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(NULL AS VARCHAR) AS season, count(*) AS n FROM {t}"
    for t in rp.STORED_TABLES) + " UNION ALL SELECT 'games', season, count(*) FROM games GROUP BY season"

_HISTORY_CTE = _logs_cte(_LATEST) + """,
h AS (
  SELECT player_id, game_id,
         CAST(row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) AS INTEGER) AS rn,
         game_date, season, opp_team_id, pts, reb, ast, fg3m, fga, min AS minutes
  FROM pl QUALIFY rn <= 35
),
p AS (SELECT * FROM h WHERE coalesce(minutes, 0) > 0)
"""


def _values_sql(source: str) -> str:
    """Observed value of every stat and combo per row of ``source``; missing parts count 0."""
    parts = []
    for s in ALL_STATS:
        expr = " + ".join(f"coalesce({p}, 0)" for p in COMBOS.get(s, (s,)))
        parts.append(f"SELECT player_id, game_id, rn, game_date, opp_team_id, '{s}' AS stat, "
                     f"CAST({expr} AS INTEGER) AS value FROM {source}")
    return " UNION ALL ".join(parts)


PLAYER_HISTORY_SQL = _HISTORY_CTE + "SELECT * FROM h"

PLAYED_GAMES_SQL = _HISTORY_CTE + "SELECT player_id, game_id, rn, game_date, minutes, pts FROM p"

COMBO_ACTUALS_SQL = _HISTORY_CTE + f", v AS ({_values_sql('h')}) SELECT player_id, game_id, stat, value FROM v"


def _pct_sql(cond: str) -> str:
    return (f"round(100.0 * count(*) FILTER (WHERE {cond} AND v.value > ln.line)"
            f" / NULLIF(count(*) FILTER (WHERE {cond}), 0), 1)")


_HIT_RATES_CTE = _HISTORY_CTE + f""", v AS ({_values_sql('h')}),
ln AS (SELECT row_number() OVER () AS lid, * FROM prop_lines),
hr AS (
  SELECT ln.player_id, ln.stat, ln.line, ln.opp_team_id,
    {", ".join(f"{_pct_sql(f'v.rn <= {n}')} AS l{n}" for n in rp.HIT_WINDOWS)},
    CASE WHEN ln.opp_team_id IS NULL THEN NULL ELSE {_pct_sql('v.opp_team_id = ln.opp_team_id')} END AS h2h,
    {_pct_sql('v.rn IS NOT NULL')} AS szn
  FROM ln LEFT JOIN v ON v.player_id = ln.player_id AND v.stat = ln.stat
  GROUP BY ln.lid, ln.player_id, ln.stat, ln.line, ln.opp_team_id
)
"""

HIT_RATES_SQL = _HIT_RATES_CTE + "SELECT * FROM hr"

HIT_RATE_BANDS_SQL = _HIT_RATES_CTE + " UNION ALL ".join(f"""
SELECT player_id, stat, line, '{w}' AS window, {w} AS rate,
  CAST(CASE WHEN {w} IS NULL THEN NULL WHEN {w} >= 75 THEN 5 WHEN {w} >= 60 THEN 4 WHEN {w} >= 50 THEN 3
       WHEN {w} >= 40 THEN 2 ELSE 1 END AS INTEGER) AS band FROM hr""" for w in ("l5", "l10", "l15", "l30", "h2h", "szn"))

_RECENT_FORM_SQL = f"""
rf AS (
  SELECT player_id, avg(pts) FILTER (WHERE rn <= 10) AS roll10_pts, max(game_date) AS last_game_date,
         arg_max(team_id, (game_date, game_id)) AS last_team_id
  FROM (SELECT l.player_id, l.pts, l.team_id, g.game_date, g.game_id,
               row_number() OVER (PARTITION BY l.player_id ORDER BY g.game_date DESC, g.game_id DESC) AS rn
        FROM player_game_logs l JOIN games g ON g.game_id = l.game_id WHERE g.game_date < {_SLATE_DAY})
  GROUP BY player_id
)"""

RECENT_FORM_SQL = "WITH " + _RECENT_FORM_SQL + " SELECT * FROM rf"

OPPONENT_SEASON_STATS_SQL = """
SELECT t.team_id, round(avg(t.def_rating), 1) AS def_rating, round(avg(t.pace), 1) AS pace
FROM team_game_logs t JOIN games g ON g.game_id = t.game_id
WHERE g.season = (SELECT arg_max(season, (game_date, season)) FROM games)
GROUP BY t.team_id HAVING avg(t.def_rating) IS NOT NULL
"""


def _snapshot_source(s: str) -> str:
    return ("reb" if s == "ra" else "pts") if s in COMBOS else s


FEATURE_SNAPSHOT_SQL = _HISTORY_CTE + """,
b AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) - 1 AS pos
      FROM p QUALIFY pos >= 1),
cur AS (SELECT player_id, arg_max(season, (game_date, game_id)) AS cs FROM b GROUP BY player_id),
agg AS (
  SELECT b.player_id, """ + ", ".join(
    f"avg({c}) FILTER (WHERE pos <= 5) AS r5_{c}, avg({c}) FILTER (WHERE pos <= 10) AS r10_{c}, "
    f"avg({c}) FILTER (WHERE season = cs) AS sa_{c}"
    for c in ("pts", "reb", "ast", "fg3m", "minutes", "fga")) + """,
    CAST(count(*) FILTER (WHERE season = cs) AS INTEGER) AS gps
  FROM b JOIN cur ON cur.player_id = b.player_id GROUP BY b.player_id
)
""" + " UNION ALL ".join(f"""
SELECT player_id, '{s}' AS stat, round_even(r5_{_snapshot_source(s)}, 1) AS roll5,
  round_even(r10_{_snapshot_source(s)}, 1) AS roll10, round_even(sa_{_snapshot_source(s)}, 1) AS season_avg,
  round_even(r5_minutes, 1) AS roll5_min, round_even(r10_minutes, 1) AS roll10_min,
  {"round_even(r5_fga, 1)" if s == "pts" else "CAST(NULL AS DOUBLE)"} AS roll5_fga,
  {"round_even(r10_fga, 1)" if s == "pts" else "CAST(NULL AS DOUBLE)"} AS roll10_fga,
  gps AS games_played_season, CASE WHEN gps < 10 THEN 1 ELSE 0 END AS is_cold_start FROM agg""" for s in ALL_STATS)

TEAM_LABELS_SQL = """
WITH s AS (
  SELECT home_team_id AS team_id, game_id, 1 AS is_home, away_team_id AS opp_team_id FROM games
  UNION ALL SELECT away_team_id, game_id, 0, home_team_id FROM games
)
SELECT s.team_id, s.game_id, coalesce(t.abbreviation, 'UNK') AS team_abbr, coalesce(o.abbreviation, 'UNK') AS opp_abbr,
       CASE WHEN s.is_home = 1 THEN 'Home' ELSE 'Away' END AS venue
FROM s LEFT JOIN teams t ON t.team_id = s.team_id LEFT JOIN teams o ON o.team_id = s.opp_team_id
"""

_SLATE_CTE = "WITH " + _RECENT_FORM_SQL + f""",
kg AS (
  SELECT game_id, home_team_id, away_team_id FROM games
  UNION ALL
  SELECT GAME_ID, min(HOME_TEAM_ID), arg_min(VISITOR_TEAM_ID, (HOME_TEAM_ID, VISITOR_TEAM_ID)) FROM schedule_feed
  WHERE GAME_ID NOT IN (SELECT game_id FROM games) GROUP BY GAME_ID
),
sl AS (
  SELECT p.model_run_id, p.player_id, p.game_id, p.prediction_date,
         coalesce(pl.full_name, CAST(p.player_id AS VARCHAR)) AS player_name,
         round(p.predicted_pts, 1) AS predicted_pts, round(p.predicted_reb, 1) AS predicted_reb,
         round(p.predicted_ast, 1) AS predicted_ast, round(p.predicted_fg3m, 1) AS predicted_fg3m,
         round(rf.roll10_pts, 1) AS roll10_pts,
         CASE WHEN rf.last_team_id = kg.home_team_id THEN 1 ELSE 0 END AS is_home,
         CASE WHEN rf.last_team_id = kg.home_team_id THEN kg.away_team_id ELSE kg.home_team_id END AS opp_team_id,
         CAST(date_diff('day', rf.last_game_date, p.prediction_date) AS INTEGER) AS rest_days
  FROM predictions p JOIN kg ON kg.game_id = p.game_id
  LEFT JOIN players pl ON pl.player_id = p.player_id
  LEFT JOIN rf ON rf.player_id = p.player_id
  WHERE p.prediction_date = {_SLATE_DAY}
),
cp AS (""" + " UNION ALL ".join(
    f"SELECT model_run_id, player_id, game_id, '{s}' AS stat, "
    + (f"round_even({' + '.join(f'predicted_{p}' for p in COMBOS[s])}, 1)" if s in COMBOS else f"predicted_{s}")
    + " AS predicted FROM sl" for s in ALL_STATS) + """
)
"""

SLATE_SQL = _SLATE_CTE + "SELECT * FROM sl"

COMBO_PREDICTIONS_SQL = _SLATE_CTE + "SELECT * FROM cp"

RECENT_SERIES_SQL = _HISTORY_CTE + f""", v AS ({_values_sql('p')}),
ln AS (SELECT row_number() OVER () AS lid, * FROM prop_lines),
j AS (
  SELECT ln.lid, ln.player_id, ln.stat, ln.line, ln.opp_team_id, v.game_id, v.value,
         row_number() OVER (PARTITION BY ln.lid ORDER BY v.game_date DESC, v.game_id DESC) AS pos
  FROM ln JOIN v ON v.player_id = ln.player_id AND v.stat = ln.stat
  WHERE ln.opp_team_id IS NULL OR v.opp_team_id = ln.opp_team_id
),
best AS (
  SELECT c.player_id, c.stat, c.predicted FROM ({COMBO_PREDICTIONS_SQL}) c
  JOIN ({COMBO_PREDICTIONS_SQL}) q ON q.stat = 'pts' AND q.player_id = c.player_id AND q.game_id = c.game_id AND q.model_run_id = c.model_run_id
  QUALIFY row_number() OVER (PARTITION BY c.player_id, c.stat ORDER BY q.predicted DESC NULLS LAST, c.model_run_id DESC, c.game_id DESC) = 1
),
r AS (
  SELECT j.*, CASE WHEN line > 0 THEN line ELSE coalesce(best.predicted, avg(value) OVER (PARTITION BY lid)) END AS reference
  FROM j LEFT JOIN best ON best.player_id = j.player_id AND best.stat = j.stat WHERE pos <= 20
)
SELECT player_id, stat, line, opp_team_id, game_id, CAST(pos AS INTEGER) AS pos, value, reference, value > reference AS above FROM r
"""

TOP_PREDICTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY predicted_pts DESC NULLS LAST, player_id, game_id, model_run_id) AS INTEGER) AS rank,
       model_run_id, player_id, game_id, predicted_pts AS predicted
FROM predictions WHERE prediction_date = {_SLATE_DAY}
QUALIFY rank <= 20
"""

ACTIVE_MODELS_SQL = """
SELECT stat, arg_max(run_id, (trained_at, run_id)) AS run_id, max(trained_at) AS trained_at,
       arg_max_null(train_end_date, (trained_at, run_id)) AS train_end_date,
       arg_max_null(artifact_path, (trained_at, run_id)) AS artifact_path
FROM model_runs GROUP BY stat
"""

LATEST_MODEL_INFO_SQL = """
SELECT run_id, stat, trained_at, train_end_date, cv_mae, baseline_mae FROM model_runs
ORDER BY trained_at DESC, run_id DESC LIMIT 1
"""

_LRP_SQL = """
lrp AS (
  SELECT stat, arg_max(run_id, (trained_at, run_id)) AS run_id,
         arg_max_null(CASE WHEN residual_mean IS NULL OR CAST(residual_mean AS VARCHAR) ILIKE '%nan' THEN 0.0
                      ELSE residual_mean END, (trained_at, run_id)) AS residual_mean,
         arg_max_null(residual_std, (trained_at, run_id)) AS residual_std
  FROM model_runs
  WHERE residual_std IS NOT NULL AND NOT (CAST(residual_std AS VARCHAR) ILIKE '%nan') AND residual_std > 0
  GROUP BY stat
)"""

LATEST_RESIDUAL_PARAMS_SQL = "WITH " + _LRP_SQL + " SELECT * FROM lrp"

_PARTS_VALUES = ", ".join(f"('{s}', '{p}')" for s in ALL_STATS for p in COMBOS.get(s, (s,)))

_COMBO_RESIDUALS_SQL = _LRP_SQL + f""",
parts(stat, part) AS (VALUES {_PARTS_VALUES}),
cr AS (
  SELECT pt.stat,
         CASE WHEN count(l.residual_std) = count(*) THEN sum(l.residual_mean) END AS residual_mean,
         CASE WHEN count(l.residual_std) = count(*) THEN sqrt(sum(l.residual_std * l.residual_std)) END AS residual_std
  FROM parts pt LEFT JOIN lrp l ON l.stat = pt.part GROUP BY pt.stat
)"""

COMBO_RESIDUALS_SQL = "WITH " + _COMBO_RESIDUALS_SQL + " SELECT * FROM cr"

# Abramowitz and Stegun 26.2.17 for the normal distribution function, in SQL.
_AS = "(1.0 / (1.0 + 0.2316419 * abs(z)))"
_POLY = (f"({_AS} * (0.319381530 + {_AS} * (-0.356563782 + {_AS} * (1.781477937 + {_AS} * "
         f"(-1.821255978 + {_AS} * 1.330274429)))))")
_UPPER = f"(exp(-(z * z) / 2.0) / 2.5066282746310002 * {_POLY})"
_PHI = f"(CASE WHEN z >= 0 THEN 1.0 - {_UPPER} ELSE {_UPPER} END)"

OVER_UNDER_SQL = _SLATE_CTE.replace("WITH ", "WITH " + _COMBO_RESIDUALS_SQL + ",", 1) + f""",
j AS (
  SELECT ln.player_id, ln.stat, ln.line, cp.model_run_id, cp.game_id, cp.predicted,
         cr.residual_std AS sd,
         (ln.line - cp.predicted - coalesce(cr.residual_mean, 0.0)) / cr.residual_std AS z
  FROM prop_lines ln JOIN cp ON cp.player_id = ln.player_id AND cp.stat = ln.stat
  LEFT JOIN cr ON cr.stat = ln.stat
  WHERE ln.line > 0
),
pr AS (
  SELECT *, CASE WHEN predicted IS NOT NULL AND sd > 0 THEN 1.0 - {_PHI} END AS po FROM j
)
SELECT player_id, stat, line, model_run_id, game_id, predicted, round(po, 4) AS p_over, round(1.0 - po, 4) AS p_under,
       round(po - 0.5, 4) AS edge,
       CASE WHEN po IS NULL THEN NULL WHEN round(po - 0.5, 4) > 0 THEN 'Over' ELSE 'Under' END AS lean
FROM pr
"""

RESIDUAL_FIT_SQL = """
SELECT model_run_id, count(*) AS n,
       CASE WHEN count(*) >= 30 THEN avg(actual_pts - predicted_pts) ELSE 0.0 END AS residual_mean,
       CASE WHEN count(*) >= 30 THEN stddev_pop(actual_pts - predicted_pts) END AS residual_std
FROM predictions WHERE actual_pts IS NOT NULL GROUP BY model_run_id
"""

# ------------------------------------------------------------- query functions


def _as_of(wh, as_of):
    return as_date(as_of) or latest_game_date(wh["games"])


def season_ranks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh = reader(spark, root)
    return uv.season_ranks(wh["games"], _as_of(wh, as_of))


def qualifying_players(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh = reader(spark, root)
    return uv.qualifying_players(wh["player_game_logs"], wh["games"], wh["players"], _as_of(wh, as_of))


def current_team(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh = reader(spark, root)
    return uv.current_team(wh["player_game_logs"], wh["games"], _as_of(wh, as_of))


def latest_team_ratings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh = reader(spark, root)
    return uv.latest_team_ratings(wh["team_game_logs"], wh["games"], _as_of(wh, as_of))


def latest_features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh = reader(spark, root)
    day = _as_of(wh, as_of)
    rows = uv.latest_features(wh["player_game_logs"], wh["games"], wh["team_game_logs"], wh["players"], day)
    return rows.select("player_id", "game_id", "game_date", "season", "roll10_pts", "season_avg_pts",
                       "games_played_season")


def scoring_rows(spark: SparkSession, root: str, today=None) -> tuple[DataFrame, dt.date]:
    """Whole scoring rows for ``today`` (default: the next date with scheduled games)."""
    wh = reader(spark, root)
    day = as_date(today) or next_slate_date(wh["schedule_feed"])
    sched = ing.read_schedule(wh["schedule_feed"], day)
    rows = uv.inference_rows(wh["player_game_logs"], wh["games"], wh["team_game_logs"], wh["players"], sched, day)
    return rows, day


def inference_features(spark: SparkSession, root: str, today=None) -> DataFrame:
    return scoring_rows(spark, root, today)[0].select(*uv.INFERENCE_COLUMNS)


def fresh_inference(spark: SparkSession, root: str, today=None) -> DataFrame:
    """Scoring rows for ``today`` whose form features include each player's latest game."""
    wh = reader(spark, root)
    day = as_date(today) or next_slate_date(wh["schedule_feed"])
    sched = ing.read_schedule(wh["schedule_feed"], day)
    rows = uv.fresh_rows(wh["player_game_logs"], wh["games"], wh["team_game_logs"], wh["players"], sched, day)
    return rows.select(*uv.FRESH_COLUMNS)


def coverage_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh = reader(spark, root)
    universe = uv.qualifying_players(wh["player_game_logs"], wh["games"], wh["players"], _as_of(wh, as_of))
    return rp.coverage_summary(universe, wh["predictions"])


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = reader(spark, root)
    return rp.table_counts({t: wh[t] for t in rp.STORED_TABLES})


def _history(wh, as_of=None, limit: int = rp.HISTORY_LIMIT) -> DataFrame:
    pl = ft.player_logs_as_of(wh["player_game_logs"], wh["games"], _as_of(wh, as_of))
    return rp.player_history(pl, limit)


def player_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _history(reader(spark, root), as_of)


def played_games(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rp.played(_history(reader(spark, root), as_of)).select(
        "player_id", "game_id", "rn", "game_date", "minutes", "pts")


def combo_actuals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rp.combo_actuals(_history(reader(spark, root), as_of))


def hit_rates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh = reader(spark, root)
    return rp.hit_rates(wh["prop_lines"], _history(wh, as_of))


def hit_rate_bands(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rp.hit_rate_bands(hit_rates(spark, root, as_of))


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    wh = reader(spark, root)
    return rp.recent_form(wh["player_game_logs"], wh["games"], rp.slate_date(wh["predictions"]))


def opponent_season_stats(spark: SparkSession, root: str) -> DataFrame:
    wh = reader(spark, root)
    return rp.opponent_season_stats(wh["team_game_logs"], wh["games"])


def feature_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rp.feature_snapshot(rp.played(_history(reader(spark, root), as_of)))


def recent_series(spark: SparkSession, root: str, n: int = 20, as_of=None) -> DataFrame:
    wh = reader(spark, root)
    return rp.recent_series(wh["prop_lines"], rp.played(_history(wh, as_of)), rp.combo_predictions(_slate(wh)), n)


def team_labels(spark: SparkSession, root: str) -> DataFrame:
    wh = reader(spark, root)
    return rp.team_labels(ft.game_sides(wh["games"]), wh["teams"])


def _slate(wh) -> DataFrame:
    return rp.slate(wh["predictions"], wh["games"], wh["schedule_feed"], wh["players"], wh["player_game_logs"])


def slate(spark: SparkSession, root: str) -> DataFrame:
    return _slate(reader(spark, root))


def combo_predictions(spark: SparkSession, root: str) -> DataFrame:
    return rp.combo_predictions(_slate(reader(spark, root)))


def top_predictions(spark: SparkSession, root: str, stat: str = "pts", k: int = 20) -> DataFrame:
    return rp.top_predictions(reader(spark, root)["predictions"], stat, k)


def active_models(spark: SparkSession, root: str) -> DataFrame:
    return reg.active_models(reader(spark, root)["model_runs"])


def latest_model_info(spark: SparkSession, root: str) -> DataFrame:
    return reg.latest_model_info(reader(spark, root)["model_runs"])


def latest_residual_params(spark: SparkSession, root: str) -> DataFrame:
    return reg.latest_residual_params(reader(spark, root)["model_runs"])


def combo_residuals(spark: SparkSession, root: str) -> DataFrame:
    return reg.combo_residuals(reg.latest_residual_params(reader(spark, root)["model_runs"]))


def over_under(spark: SparkSession, root: str) -> DataFrame:
    wh = reader(spark, root)
    preds = rp.combo_predictions(_slate(wh))
    resid = reg.combo_residuals(reg.latest_residual_params(wh["model_runs"]))
    return reg.over_under(wh["prop_lines"], preds, resid)


def residual_fit(spark: SparkSession, root: str) -> DataFrame:
    return reg.residual_fit(reader(spark, root)["predictions"])


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"F", "dt"}]
