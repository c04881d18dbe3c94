"""Loading feeds into the stored tables: the daily load, the historical
backfill, and the single-table upserts they are made of.

Query functions take ``(spark, root)``: they read the tables under ``root`` and
write any rewritten table to a fresh folder under the checkpoint directory,
returning the new table. The ``*_SQL`` constants restate the results in SQL.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators import features as ft
from formcast.operators import ingest as ing
from formcast.operators import upkeep
from formcast.plans.common import as_date, latest_game_date, next_slate_date, reader, writer
from formcast.plans.store import materialize, upsert_into
from formcast.schemas import FEED_MEASURES
from formcast.sources.feeds import read_feed
from formcast.sources.tables import Warehouse

log = logging.getLogger(__name__)

STORED_TABLES = ("games", "players", "player_game_logs", "team_game_logs", "model_runs", "predictions")

# ---------------------------------------------------------------- SQL checks
# NaN is recognised by its text form, which holds for every NaN bit pattern.

_MEASURE_SQL = ",\n  ".join(
    f"TRY_CAST(trunc({m}) AS INTEGER) AS {m.lower()}"
    for m in FEED_MEASURES if m != "MIN")

_NORM_SQL = f"""
norm AS (
  SELECT PLAYER_ID AS player_id, GAME_ID AS game_id, TEAM_ID AS team_id,
  CASE WHEN CAST(b.MIN AS VARCHAR) ILIKE '%nan' THEN NULL ELSE b.MIN END AS min,
  {_MEASURE_SQL},
  TRY_CAST(left(GAME_DATE, 10) AS DATE) AS game_date, SEASON_YEAR AS season, season_type, ingested_at,
  MATCHUP AS matchup
  FROM box_scores b
)"""

_VALUE_COLS = ["team_id", "min", *[m.lower() for m in FEED_MEASURES if m != "MIN"],
               "game_date", "season", "season_type", "ingested_at", "matchup"]
_NORM_COLS = ", ".join(["player_id", "game_id", *_VALUE_COLS[:-1]])
_LOG_COLS = ", ".join(ing.LOG_COLUMNS)

_MERGED_SQL = "WITH " + _NORM_SQL + f""",
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id
      ORDER BY (season_type = 'Regular Season') DESC, ingested_at DESC,
      {", ".join(f"{c} DESC NULLS LAST" for c in _VALUE_COLS)}) AS rn
    FROM norm) WHERE rn = 1
),
dg AS (
  SELECT game_id,
    min(game_date) FILTER (WHERE contains(matchup, ' vs. ')) AS game_date,
    min(season) FILTER (WHERE contains(matchup, ' vs. ')) AS season,
    min(team_id) FILTER (WHERE contains(matchup, ' vs. ')) AS home_team_id,
    min(team_id) FILTER (WHERE NOT contains(matchup, ' vs. ')) AS away_team_id
  FROM merged GROUP BY game_id
  HAVING min(team_id) FILTER (WHERE contains(matchup, ' vs. ')) IS NOT NULL
     AND min(team_id) FILTER (WHERE NOT contains(matchup, ' vs. ')) IS NOT NULL
),
vl AS (SELECT {_LOG_COLS} FROM merged WHERE game_id IN (SELECT game_id FROM dg))
"""

NORMALIZE_BOX_SCORES_SQL = "WITH " + _NORM_SQL + f" SELECT {_NORM_COLS} FROM norm"

MERGE_FEEDS_SQL = _MERGED_SQL + f"SELECT {_NORM_COLS} FROM merged"

DERIVE_GAMES_SQL = _MERGED_SQL + "SELECT * FROM dg"

DROPPED_GAMES_SQL = _MERGED_SQL + """
SELECT left(game_id, 5) AS prefix, count(*) AS dropped
FROM (SELECT DISTINCT GAME_ID AS game_id FROM box_scores WHERE GAME_ID NOT IN (SELECT game_id FROM dg))
GROUP BY 1
"""

LOGS_WITH_VALID_GAME_SQL = _MERGED_SQL + "SELECT * FROM vl"

_COMPARED = sorted(("team_id", "min", *(m.lower() for m in FEED_MEASURES if m != "MIN")))
RECONCILE_FEED_SQL = _MERGED_SQL + f""",
j AS (
  SELECT m.player_id, m.game_id, m.game_date, s.player_id IS NULL AS missing, m.pts AS feed_pts, s.pts AS stored_pts,
         m.game_id IN (SELECT game_id FROM dg) AS loadable,
         concat_ws(',', {", ".join(f"CASE WHEN m.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _COMPARED)}) AS changed
  FROM merged m LEFT JOIN player_game_logs s ON s.player_id = m.player_id AND s.game_id = m.game_id
)
SELECT player_id, game_id, game_date, CASE WHEN missing THEN 'missing' ELSE 'changed' END AS status,
       CASE WHEN missing THEN [] ELSE string_split(changed, ',') END AS changed, feed_pts, stored_pts, loadable
FROM j WHERE missing OR changed <> ''
"""

UPSERT_GAMES_SQL = _MERGED_SQL + """
SELECT * FROM games WHERE game_id NOT IN (SELECT game_id FROM dg)
UNION ALL SELECT * FROM dg
"""

UPSERT_PLAYER_LOGS_SQL = _MERGED_SQL + f"""
SELECT {_LOG_COLS} FROM player_game_logs l
WHERE NOT EXISTS (SELECT 1 FROM vl WHERE vl.player_id = l.player_id AND vl.game_id = l.game_id)
UNION ALL SELECT * FROM vl
"""

_ROSTER_SQL = """
roster AS (
  SELECT PERSON_ID AS player_id, arg_max(DISPLAY_FIRST_LAST, (DISPLAY_FIRST_LAST, coalesce(ROSTERSTATUS = 1, false))) AS full_name,
         arg_max(coalesce(ROSTERSTATUS = 1, false), (DISPLAY_FIRST_LAST, coalesce(ROSTERSTATUS = 1, false))) AS is_active
  FROM roster_feed
  WHERE TRY_CAST(FROM_YEAR AS DOUBLE) IS NOT NULL AND TRY_CAST(TO_YEAR AS DOUBLE) IS NOT NULL
    AND TRY_CAST(FROM_YEAR AS DOUBLE) <= 2025 AND TRY_CAST(TO_YEAR AS DOUBLE) >= 2020
  GROUP BY PERSON_ID
)"""

LOAD_ROSTER_SQL = "WITH " + _ROSTER_SQL + " SELECT * FROM roster"

UPSERT_PLAYERS_SQL = "WITH " + _ROSTER_SQL + """
SELECT * FROM players WHERE player_id NOT IN (SELECT player_id FROM roster)
UNION ALL
SELECT r.player_id, r.full_name, p.position, r.is_active
FROM roster r LEFT JOIN players p ON p.player_id = r.player_id
"""

_RATINGS_SQL = """
ratings AS (
  SELECT TEAM_ID AS team_id, season,
    arg_max(CASE WHEN CAST(DEF_RATING AS VARCHAR) ILIKE '%nan' THEN NULL ELSE DEF_RATING END, k) AS def_rating,
    arg_max(CASE WHEN CAST(OFF_RATING AS VARCHAR) ILIKE '%nan' THEN NULL ELSE OFF_RATING END, k) AS off_rating,
    arg_max(CASE WHEN CAST(PACE AS VARCHAR) ILIKE '%nan' THEN NULL ELSE PACE END, k) AS pace
  FROM (SELECT *, (coalesce(CASE WHEN CAST(DEF_RATING AS VARCHAR) ILIKE '%nan' THEN NULL ELSE DEF_RATING END, -1e300),
                   coalesce(CASE WHEN CAST(OFF_RATING AS VARCHAR) ILIKE '%nan' THEN NULL ELSE OFF_RATING END, -1e300),
                   coalesce(CASE WHEN CAST(PACE AS VARCHAR) ILIKE '%nan' THEN NULL ELSE PACE END, -1e300)) AS k FROM team_ratings)
  GROUP BY TEAM_ID, season
),
sides AS (
  SELECT home_team_id AS team_id, game_id, season FROM games
  UNION ALL SELECT away_team_id, game_id, season FROM games
),
tgr AS (
  SELECT s.team_id, s.game_id, r.def_rating, r.off_rating, r.pace
  FROM sides s JOIN ratings r ON r.team_id = s.team_id AND r.season = s.season
)"""

TEAM_GAME_RATINGS_SQL = "WITH " + _RATINGS_SQL + " SELECT * FROM tgr"

UPSERT_TEAM_LOGS_SQL = "WITH " + _RATINGS_SQL + """
SELECT * FROM team_game_logs t
WHERE NOT EXISTS (SELECT 1 FROM tgr WHERE tgr.team_id = t.team_id AND tgr.game_id = t.game_id)
UNION ALL SELECT * FROM tgr
"""

READ_BOX_SCORES_SQL = "SELECT * FROM box_scores"

READ_ROSTER_SQL = "SELECT * FROM roster_feed"

READ_TEAM_RATINGS_SQL = "WITH " + _RATINGS_SQL + " SELECT * FROM ratings"

CAREER_OVERLAP_SQL = """
SELECT * FROM roster_feed
WHERE TRY_CAST(FROM_YEAR AS DOUBLE) <= 2025 AND TRY_CAST(TO_YEAR AS DOUBLE) >= 2020
"""

NORMALIZE_ROSTER_SQL = """
SELECT PERSON_ID AS player_id, DISPLAY_FIRST_LAST AS full_name, coalesce(ROSTERSTATUS = 1, false) AS is_active
FROM roster_feed
"""

READ_SCHEDULE_SQL = """
SELECT GAME_ID AS game_id, game_date, min(HOME_TEAM_ID) AS home_team_id,
       arg_min(VISITOR_TEAM_ID, (HOME_TEAM_ID, VISITOR_TEAM_ID)) AS away_team_id
FROM schedule_feed
WHERE game_date = (SELECT min(game_date) FROM schedule_feed WHERE game_status = 'Scheduled')
GROUP BY GAME_ID, game_date
"""

BACKFILL_ACTUALS_SQL = """
WITH day AS (SELECT game_id FROM games WHERE game_date = (SELECT max(game_date) FROM games))
SELECT p.prediction_id, p.model_run_id, p.player_id, p.game_id, p.prediction_date, p.predicted_pts,
       p.predicted_reb, p.predicted_ast, p.predicted_fg3m,
       CASE WHEN p.actual_pts IS NULL AND p.game_id IN (SELECT game_id FROM day) THEN l.pts ELSE p.actual_pts END AS actual_pts
FROM predictions p LEFT JOIN player_game_logs l ON l.player_id = p.player_id AND l.game_id = p.game_id
"""

_DAY_SQL = "(SELECT CAST(min(game_date) - 1 AS DATE) FROM schedule_feed WHERE game_status = 'Scheduled')"
_DAY_LABEL_SQL = (f"(SELECT CAST(y AS VARCHAR) || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') FROM "
                  f"(SELECT year(d) - CASE WHEN month(d) >= 10 THEN 0 ELSE 1 END AS y FROM (SELECT {_DAY_SQL} AS d)))")

INGEST_DAY_SQL = _MERGED_SQL.replace(
    "FROM box_scores b\n)", f"FROM box_scores b\n  WHERE TRY_CAST(left(GAME_DATE, 10) AS DATE) = {_DAY_SQL}"
    f" AND SEASON_YEAR = {_DAY_LABEL_SQL}\n)") + """
SELECT CAST(min(game_date) - 1 AS DATE) AS game_date,
       (SELECT count(*) FROM dg) AS n_games, (SELECT count(*) FROM vl) AS n_logs
FROM schedule_feed WHERE game_status = 'Scheduled'
"""

# ------------------------------------------------------------ library jobs


def season_of(day: dt.date) -> str:
    """Season label of a date; a season starts on 1 October."""
    start = day.year if day.month >= 10 else day.year - 1
    return f"{start}-{(start + 1) % 100:02d}"


def feed_games_and_logs(box_scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Derived games and their valid logs from raw feed rows."""
    merged = ing.merge_feeds(ing.normalize(box_scores))
    games = ing.derive_games(merged)
    return games, ing.logs_with_valid_game(merged, games)


def load_games_and_logs(wh: Warehouse, box_scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert feed games, then their logs (games first, so no log lacks its game).
    Returns the submitted games and logs, materialised."""
    merged = materialize(ing.merge_feeds(ing.normalize(box_scores)))  # one merge serves games and logs
    games_in = materialize(ing.derive_games(merged))
    logs_in = materialize(ing.logs_with_valid_game(merged, games_in))
    upsert_into(wh, "games", games_in)
    upsert_into(wh, "player_game_logs", logs_in)
    return games_in, logs_in


def ingest_game_date(wh: Warehouse, game_date: dt.date) -> DataFrame:
    """Load one game date (of its season) from the landed feed; one summary row."""
    season = season_of(game_date)
    day = (wh["box_scores"]
           .where((F.try_to_date(F.substring("GAME_DATE", 1, 10)) == F.lit(game_date))
                  & (F.col("SEASON_YEAR") == season)))
    games_in, logs_in = load_games_and_logs(wh, day)
    return wh.spark.createDataFrame(
        [(game_date, games_in.count(), logs_in.count())],
        "game_date date, n_games bigint, n_logs bigint")


def refresh_stored_features(wh: Warehouse, box_scores: DataFrame) -> DataFrame:
    """Load feed rows and bring the stored feature table up to date with them.

    Only the features that a new or changed game can reach are computed again, and
    only partitions with a difference are rewritten. The table is built first if
    there is none. Returns the new and changed rows with what changed.
    """
    def context(logs: DataFrame) -> DataFrame:
        return materialize(ft.logs_in_context(logs.join(fed, "game_id", "left_semi"), wh["games"], wh["team_game_logs"]))

    if not wh.exists("stored_features"):
        wh.overwrite("stored_features", ft.build_features(wh["player_game_logs"], wh["games"], wh["team_game_logs"]))
    fed = materialize(box_scores.select(F.col("GAME_ID").alias("game_id")).distinct())
    before = context(wh["player_game_logs"])
    load_games_and_logs(wh, box_scores)
    places = materialize(upkeep.changed_places(before, context(wh["player_game_logs"])))
    again = upkeep.features_again(wh["player_game_logs"], wh["games"], wh["team_game_logs"], places)
    found = materialize(upkeep.feature_changes(wh["stored_features"], again))
    if not found.isEmpty():
        upsert_into(wh, "stored_features", found.drop("status", "changed"))
    return found


def filled_actuals(predictions: DataFrame, logs: DataFrame, games: DataFrame, days) -> DataFrame:
    """Predictions whose actual points are NULL and can now be filled from the
    logs of the games on ``days`` (a date or a list of dates), with the filled
    value. A stored actual is never overwritten, so those rows never appear.

    Only predictions with a missing actual on those days are joined, never the
    whole prediction store.
    """
    days = days if isinstance(days, (list, tuple)) else [days]
    day_games = games.where(F.col("game_date").isin(days)).select("game_id")
    pts = (logs.join(day_games, "game_id", "left_semi")
           .where(F.col("pts").isNotNull()).select("player_id", "game_id", F.col("pts").alias("_log_pts")))
    open_rows = predictions.where(F.col("actual_pts").isNull()).join(day_games, "game_id", "left_semi")
    return open_rows.join(pts, ["player_id", "game_id"], "inner").select(
        *[F.col("_log_pts").cast("int").alias(c) if c == "actual_pts" else F.col(c) for c in predictions.columns])


def backfill_actual_pts(wh: Warehouse, days) -> int:
    """Fill missing actuals of ``days`` across all model runs; returns rows filled.

    Only the prediction partitions (model runs) holding a filled row are rewritten.
    """
    changed = materialize(filled_actuals(wh["predictions"], wh["player_game_logs"], wh["games"], days))
    n = changed.count()
    if n:
        upsert_into(wh, "predictions", changed)
    return n


def team_logs_from_ratings(wh: Warehouse, games: DataFrame) -> DataFrame:
    incoming = materialize(ing.team_game_ratings(wh["team_ratings"], games))
    upsert_into(wh, "team_game_logs", incoming)
    return incoming


def players_from_roster(wh: Warehouse, first_year: int = 2020, last_year: int = 2025) -> DataFrame:
    incoming = materialize(ing.load_roster(wh["roster_feed"], first_year, last_year))
    upsert_into(wh, "players", incoming.withColumn("position", F.lit(None).cast("string")),
                keep=("position",))
    return incoming


def backfill_all(wh: Warehouse) -> DataFrame:
    """Historical load of every feed season at once, then team ratings over the
    resulting games, then the roster. One row per season of rows submitted."""
    games_in, logs_in = load_games_and_logs(wh, wh["box_scores"])
    tl_in = team_logs_from_ratings(wh, wh["games"])
    players_from_roster(wh)
    season_of_game = wh["games"].select("game_id", "season")
    n_games = games_in.groupBy("season").agg(F.count(F.lit(1)).alias("n_games"))
    n_logs = (logs_in.join(games_in.select("game_id", "season"), "game_id")
              .groupBy("season").agg(F.count(F.lit(1)).alias("n_logs")))
    n_tl = (tl_in.join(season_of_game, "game_id")
            .groupBy("season").agg(F.count(F.lit(1)).alias("n_team_logs")))
    out = n_games.join(n_logs, "season", "full").join(n_tl, "season", "full")
    return out.select("season", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("n_games", "n_logs", "n_team_logs")])


def write_predictions(wh: Warehouse, scored: DataFrame) -> DataFrame:
    """Upsert a day's scored predictions, keeping known actuals and ids.

    ``scored`` has model_run_id, player_id, game_id, prediction_date and the four
    predictions. predicted_pts is required; other missing or NaN predictions
    become NULL. New keys get a fresh id and NULL actual points.
    """
    if scored.where(F.col("predicted_pts").isNull() | F.isnan("predicted_pts")).limit(1).count():
        raise ValueError("predicted_pts is required for every scored row")
    preds = ["predicted_pts", "predicted_reb", "predicted_ast", "predicted_fg3m"]
    cleaned = scored.select(
        F.col("model_run_id").cast("bigint"), F.col("player_id").cast("bigint"), "game_id",
        F.col("prediction_date").cast("date"),
        *[F.nanvl(F.col(p).cast("double"), F.lit(None).cast("double")).alias(p) if p in scored.columns
          else F.lit(None).cast("double").alias(p) for p in preds])
    incoming = materialize(with_prediction_ids(wh["predictions"], cleaned))
    return upsert_into(wh, "predictions", incoming, keep=("prediction_id", "actual_pts"),
                       new_values={"prediction_id": F.col("prediction_id")})


def with_prediction_ids(stored: DataFrame, rows: DataFrame, max_tries: int = 4) -> DataFrame:
    """Candidate ids from a seeded 63-bit hash of the natural key.

    Ids of keys already stored are kept by the merge; for new keys the hash is
    re-seeded until no candidate collides with a stored id or another
    candidate, checked with one distributed join.
    """
    new_keys = rows.join(stored.select("model_run_id", "player_id", "game_id"),
                         ["model_run_id", "player_id", "game_id"], "left_anti")
    for seed in range(max_tries):
        cand = rows.withColumn(
            "prediction_id",
            F.xxhash64(F.lit(seed), "model_run_id", "player_id", "game_id").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)))
        fresh = cand.join(new_keys.select("model_run_id", "player_id", "game_id"),
                          ["model_run_id", "player_id", "game_id"], "left_semi").select("prediction_id")
        clash = (fresh.groupBy("prediction_id").count().where("count > 1").limit(1).count()
                 or fresh.join(stored.select("prediction_id"), "prediction_id", "left_semi").limit(1).count())
        if not clash:
            return cand.withColumn("actual_pts", F.lit(None).cast("int"))
    raise RuntimeError("could not assign unique prediction ids")


# ------------------------------------------------------------ query functions


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Bootstrap a warehouse: create each stored table that ``root`` lacks, as an
    empty table with its fixed schema, and report which already existed."""
    wh = writer(spark, root, "create")
    made = wh.create_missing(STORED_TABLES)
    rows = [(name, not created, created, len(wh[name].columns)) for name, created in made]
    return spark.createDataFrame(rows, "table_name string, existed boolean, created boolean, n_columns int")


def read_box_scores(spark: SparkSession, root: str, season: str | None = None, date_from=None, date_to=None,
                    season_type: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Landed box-score rows of a season and/or a date range and season type
    (all rows by default), read with the feed's fixed schema."""
    path = reader(spark, root).location("box_scores")
    return ing.box_scores_between(read_feed(spark, path, "box_scores", fmt), season,
                                  as_date(date_from), as_date(date_to), season_type)


def read_roster(spark: SparkSession, root: str, current_only: bool = False, fmt: str = "parquet") -> DataFrame:
    """Roster rows; with ``current_only``, players whose career reaches the
    season of the latest stored game."""
    wh = reader(spark, root)
    roster = read_feed(spark, wh.location("roster_feed"), "roster_feed", fmt)
    if not current_only:
        return roster
    latest = latest_game_date(wh["games"])
    year = int(season_of(latest)[:4])
    return ing.career_overlap(roster, year, year)


def read_team_ratings(spark: SparkSession, root: str, season: str | None = None, fmt: str = "parquet") -> DataFrame:
    """One cleaned ratings row per team and season (of one season if given)."""
    ratings = read_feed(spark, reader(spark, root).location("team_ratings"), "team_ratings", fmt)
    if season is not None:
        ratings = ratings.where(F.col("season") == season)
    return ing.clean_team_ratings(ratings)


def career_overlap(spark: SparkSession, root: str, first_year: int = 2020, last_year: int = 2025) -> DataFrame:
    return ing.career_overlap(reader(spark, root)["roster_feed"], first_year, last_year)


def normalize_roster(spark: SparkSession, root: str) -> DataFrame:
    return ing.normalize_roster(reader(spark, root)["roster_feed"])


def normalize_box_scores(spark: SparkSession, root: str) -> DataFrame:
    return ing.normalize_box_scores(reader(spark, root)["box_scores"])


def merge_feeds(spark: SparkSession, root: str) -> DataFrame:
    merged = ing.merge_feeds(ing.normalize(reader(spark, root)["box_scores"]))
    return merged.select(*ing.NORMALIZED_COLUMNS)


def derive_games(spark: SparkSession, root: str) -> DataFrame:
    return feed_games_and_logs(reader(spark, root)["box_scores"])[0]


def dropped_games(spark: SparkSession, root: str) -> DataFrame:
    box = reader(spark, root)["box_scores"]
    return ing.dropped_games(box, feed_games_and_logs(box)[0])


def logs_with_valid_game(spark: SparkSession, root: str) -> DataFrame:
    return feed_games_and_logs(reader(spark, root)["box_scores"])[1]


def load_roster(spark: SparkSession, root: str) -> DataFrame:
    return ing.load_roster(reader(spark, root)["roster_feed"])


def team_game_ratings(spark: SparkSession, root: str) -> DataFrame:
    wh = reader(spark, root)
    return ing.team_game_ratings(wh["team_ratings"], wh["games"])


def read_schedule(spark: SparkSession, root: str, game_date=None) -> DataFrame:
    """Games scheduled on ``game_date`` (default: the next date with scheduled games)."""
    sched = reader(spark, root)["schedule_feed"]
    day = as_date(game_date) or next_slate_date(sched)
    return ing.read_schedule(sched, day)


def upsert_games(spark: SparkSession, root: str) -> DataFrame:
    wh = writer(spark, root, "upsert-games")
    games_in = materialize(feed_games_and_logs(wh["box_scores"])[0])
    return upsert_into(wh, "games", games_in)


def upsert_player_logs(spark: SparkSession, root: str) -> DataFrame:
    wh = writer(spark, root, "upsert-logs")
    load_games_and_logs(wh, wh["box_scores"])
    return wh["player_game_logs"]


def reconcile_feed(spark: SparkSession, root: str) -> DataFrame:
    """Player games of the landed feed that the stored logs lack or hold with other values."""
    wh = reader(spark, root)
    return ing.reconcile(materialize(ing.merge_feeds(ing.normalize(wh["box_scores"]))), wh["player_game_logs"])


def refresh_features(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed feed and update the stored feature table with it."""
    wh = writer(spark, root, "refresh")
    return refresh_stored_features(wh, wh["box_scores"]).select("player_id", "game_id", "game_date", "season", "status", "changed")


def upsert_players(spark: SparkSession, root: str) -> DataFrame:
    wh = writer(spark, root, "upsert-players")
    players_from_roster(wh)
    return wh["players"]


def upsert_team_logs(spark: SparkSession, root: str) -> DataFrame:
    wh = writer(spark, root, "upsert-team-logs")
    team_logs_from_ratings(wh, wh["games"])
    return wh["team_game_logs"]


def backfill_actuals(spark: SparkSession, root: str, game_date=None) -> DataFrame:
    """Fill actual points for ``game_date`` (default: the latest stored game date).
    The number of filled rows is logged and appended to ``filled_actuals`` beside the table."""
    wh = writer(spark, root, "actuals")
    day = as_date(game_date) or latest_game_date(wh["games"])
    filled = backfill_actual_pts(wh, day)
    log.info("%s: filled the actual points of %d predictions", day, filled)
    report = spark.createDataFrame([(day, filled)], "game_date date, n_filled bigint")
    report.write.mode("append").parquet(f"{wh.root}/filled_actuals")
    return wh["predictions"]


def settle_all(wh: Warehouse) -> DataFrame:
    """Fill every missing actual of the prediction store whose game and log are
    known, in all model runs. Returns per game date (NULL: unknown games) how many
    predictions there are, how many were filled now and how many are still open."""
    games = wh["games"].select("game_id", "game_date")
    predictions = wh["predictions"]
    still_open = predictions.where(F.col("actual_pts").isNull())
    # Only the logs that open predictions wait for are grouped, not the whole history.
    pts = (wh["player_game_logs"].where(F.col("pts").isNotNull())
           .join(still_open.select("player_id", "game_id"), ["player_id", "game_id"], "left_semi").join(games, "game_id", "left_semi")
           .groupBy("player_id", "game_id").agg(F.max("pts").cast("int").alias("_log_pts")))
    found = materialize(still_open.join(pts, ["player_id", "game_id"])
                        .withColumn("actual_pts", F.col("_log_pts")).select(predictions.columns))
    filled = found.select("prediction_id", F.lit(1).alias("_filled"))
    counts = materialize(
        predictions.join(games, "game_id", "left").join(filled, "prediction_id", "left")
        .groupBy("game_date").agg(
            F.count(F.lit(1)).alias("n_predictions"), F.count("_filled").alias("n_filled"),
            F.count(F.when(F.col("actual_pts").isNull() & F.col("_filled").isNull(), 1)).alias("n_open")))
    if not found.isEmpty():
        upsert_into(wh, "predictions", found)
    return counts


SETTLE_PREDICTIONS_SQL = """
WITH p AS (
  SELECT g.game_date, p.actual_pts, l.pts FROM predictions p LEFT JOIN games g USING (game_id)
  LEFT JOIN (SELECT player_id, game_id, max(pts) AS pts FROM player_game_logs GROUP BY ALL) l
    ON l.player_id = p.player_id AND l.game_id = g.game_id)
SELECT game_date, count(*) AS n_predictions, count(*) FILTER (actual_pts IS NULL AND pts IS NOT NULL) AS n_filled,
       count(*) FILTER (actual_pts IS NULL AND pts IS NULL) AS n_open
FROM p GROUP BY game_date
"""


def settle_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Catch up on all missing actual points after missed daily runs."""
    return settle_all(writer(spark, root, "settle"))


def ingest_day(spark: SparkSession, root: str, game_date=None) -> DataFrame:
    """Load ``game_date`` (default: the day before the next scheduled slate)."""
    wh = writer(spark, root, "ingest-day")
    day = as_date(game_date) or (next_slate_date(wh["schedule_feed"]) - dt.timedelta(days=1))
    return ingest_game_date(wh, day)


def backfill(spark: SparkSession, root: str) -> DataFrame:
    wh = writer(spark, root, "backfill")
    return backfill_all(wh)
