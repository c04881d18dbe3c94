"""Raw feed rows to stored-table rows.

Box scores: type and clean each row, keep one row per player and game, derive
one game per game id that has both sides, and keep the logs of those games.
Roster and team ratings: select, normalise and spread to games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.columns import changed_columns, nan_to_null, truncate_int
from formcast.operators.features import game_sides
from formcast.schemas import FEED_MEASURES, MEASURES

REGULAR_SEASON = "Regular Season"
HOME_MARKER = " vs. "

LOG_COLUMNS = ("player_id", "game_id", "team_id", "min", *MEASURES)
NORMALIZED_COLUMNS = (*LOG_COLUMNS, "game_date", "season", "season_type", "ingested_at")


def normalize(box_scores: DataFrame) -> DataFrame:
    """Typed feed rows, keeping ``matchup`` for game derivation.

    NaN and NULL become NULL, minutes stay fractional, measures truncate toward
    zero, and the date is read from the first ten characters of GAME_DATE.
    """
    measures = [truncate_int(f).alias(f.lower()) for f in FEED_MEASURES if f != "MIN"]
    return box_scores.select(
        F.col("PLAYER_ID").alias("player_id"),
        F.col("GAME_ID").alias("game_id"),
        F.col("TEAM_ID").alias("team_id"),
        nan_to_null("MIN").alias("min"),
        *measures,
        F.try_to_date(F.substring("GAME_DATE", 1, 10)).alias("game_date"),
        F.col("SEASON_YEAR").alias("season"),
        "season_type", "ingested_at",
        F.col("MATCHUP").alias("matchup"),
    )


def normalize_box_scores(box_scores: DataFrame) -> DataFrame:
    return normalize(box_scores).select(*NORMALIZED_COLUMNS)


def merge_feeds(normalized: DataFrame) -> DataFrame:
    """One row per (player_id, game_id): regular season first, then latest delivery.

    Done as an aggregate of the greatest (priority, ingested_at, row) struct, so
    exact repeats and re-deliveries collapse map-side before the shuffle. The
    remaining fields only break exact ties, which keeps the result independent
    of row order.
    """
    value_cols = [c for c in normalized.columns if c not in ("player_id", "game_id")]
    ranked = F.struct(
        (F.col("season_type") == REGULAR_SEASON).alias("_regular"),
        F.col("ingested_at").alias("_ingested"),
        *[F.col(c) for c in value_cols],
    )
    best = normalized.groupBy("player_id", "game_id").agg(F.max(ranked).alias("_best"))
    return best.select("player_id", "game_id", *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def derive_games(merged: DataFrame) -> DataFrame:
    """One game per game id with at least one home and one away row.

    Home rows carry ' vs. ' in the matchup; date, season and home team come from
    the smallest home-row values, the away team from the smallest away-row team.
    """
    home = F.col("matchup").contains(HOME_MARKER)
    games = merged.groupBy("game_id").agg(
        F.min(F.when(home, F.col("game_date"))).alias("game_date"),
        F.min(F.when(home, F.col("season"))).alias("season"),
        F.min(F.when(home, F.col("team_id"))).alias("home_team_id"),
        F.min(F.when(~home, F.col("team_id"))).alias("away_team_id"),
    )
    return games.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())


def dropped_games(box_scores: DataFrame, games: DataFrame) -> DataFrame:
    """Feed game ids that game derivation dropped, counted by 5-character prefix."""
    ids = box_scores.select(F.col("GAME_ID").alias("game_id")).distinct()
    dropped = ids.join(games.select("game_id"), "game_id", "left_anti")
    return (dropped.groupBy(F.substring("game_id", 1, 5).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("dropped")))


def logs_with_valid_game(merged: DataFrame, games: DataFrame) -> DataFrame:
    return merged.join(games.select("game_id"), "game_id", "left_semi").select(*LOG_COLUMNS)


def reconcile(merged: DataFrame, logs: DataFrame) -> DataFrame:
    """Merged feed rows whose log is missing or holds other values, with the names
    of the differing columns and whether the feed knows both sides of the game, so
    that an upsert would take the row."""
    columns = [c for c in LOG_COLUMNS if c not in ("player_id", "game_id")]
    feed = merged.join(derive_games(merged).select("game_id", F.lit(True).alias("loadable")), "game_id", "left")
    both = feed.alias("f").join(logs.alias("s"), [F.col(f"f.{k}") == F.col(f"s.{k}") for k in ("player_id", "game_id")], "left")
    missing = F.col("s.player_id").isNull()
    return (both.select("f.player_id", "f.game_id", "f.game_date", F.when(missing, "missing").otherwise("changed").alias("status"),
                        F.when(missing, F.array().cast("array<string>")).otherwise(changed_columns(columns, "s", "f")).alias("changed"),
                        F.col("f.pts").alias("feed_pts"), F.col("s.pts").alias("stored_pts"), F.coalesce("f.loadable", F.lit(False)).alias("loadable"))
            .where((F.col("status") == "missing") | (F.size("changed") > 0)))


def career_overlap(roster: DataFrame, first_year: int = 2020, last_year: int = 2025) -> DataFrame:
    """Roster rows whose career overlaps [first_year, last_year].

    Years are read as numbers ('2021.0' is 2021); an unparseable year drops the row.
    """
    from_y = F.expr("try_cast(FROM_YEAR AS DOUBLE)")
    to_y = F.expr("try_cast(TO_YEAR AS DOUBLE)")
    return roster.where(from_y.isNotNull() & to_y.isNotNull() & (from_y <= last_year) & (to_y >= first_year))


def normalize_roster(roster: DataFrame) -> DataFrame:
    """Player id, display name and active flag (roster status 1) of each roster row."""
    active = F.coalesce(F.col("ROSTERSTATUS") == 1, F.lit(False))
    return roster.select(F.col("PERSON_ID").alias("player_id"),
                         F.col("DISPLAY_FIRST_LAST").alias("full_name"),
                         active.alias("is_active"))


def load_roster(roster: DataFrame, first_year: int = 2020, last_year: int = 2025) -> DataFrame:
    """Roster players whose career overlaps [first_year, last_year], normalised.

    A repeated id keeps its row with the greatest (name, active flag), as an
    aggregate that combines map-side.
    """
    rows = normalize_roster(career_overlap(roster, first_year, last_year))
    best = rows.groupBy("player_id").agg(F.max(F.struct("full_name", "is_active")).alias("b"))
    return best.select("player_id", F.col("b.full_name").alias("full_name"), F.col("b.is_active").alias("is_active"))


def box_scores_between(box_scores: DataFrame, season: str | None = None, date_from=None, date_to=None,
                       season_type: str | None = None) -> DataFrame:
    """Feed rows of a season and/or a date range and season type; every filter
    is optional and all of them reach the scan as plain predicates."""
    out = box_scores
    if season is not None:
        out = out.where(F.col("SEASON_YEAR") == season)
    if season_type is not None:
        out = out.where(F.col("season_type") == season_type)
    day = F.try_to_date(F.substring("GAME_DATE", 1, 10))
    if date_from is not None:
        out = out.where(day >= F.lit(date_from))
    if date_to is not None:
        out = out.where(day <= F.lit(date_to))
    return out


def clean_team_ratings(ratings: DataFrame) -> DataFrame:
    """One ratings row per team and season, NaN as NULL; duplicates keep the
    greatest (DEF_RATING, OFF_RATING, PACE)."""
    vals = F.struct(nan_to_null("DEF_RATING").alias("def_rating"),
                    nan_to_null("OFF_RATING").alias("off_rating"),
                    nan_to_null("PACE").alias("pace"))
    best = ratings.groupBy(F.col("TEAM_ID").alias("team_id"), "season").agg(F.max(vals).alias("r"))
    return best.select("team_id", "season", "r.def_rating", "r.off_rating", "r.pace")


def team_game_ratings(ratings: DataFrame, games: DataFrame) -> DataFrame:
    """Each team's season ratings copied to both sides of each of its games.

    The ratings side has one row per team and season, so it stays small and
    Spark broadcasts it under its size threshold.
    """
    r = clean_team_ratings(ratings)
    sides = game_sides(games).select("team_id", "game_id", "season")
    return (sides.join(r, ["team_id", "season"], "inner")
            .select("team_id", "game_id", "def_rating", "off_rating", "pace"))


def read_schedule(schedule: DataFrame, game_date) -> DataFrame:
    """Distinct scheduled games of one date; a game id listed with different
    teams keeps its smallest (home, visitor) pair."""
    day = schedule.where(F.col("game_date") == F.lit(game_date))
    best = day.groupBy("GAME_ID", "game_date").agg(
        F.min(F.struct("HOME_TEAM_ID", "VISITOR_TEAM_ID")).alias("t"))
    return best.select(F.col("GAME_ID").alias("game_id"), "game_date",
                       F.col("t.HOME_TEAM_ID").alias("home_team_id"),
                       F.col("t.VISITOR_TEAM_ID").alias("away_team_id"))
