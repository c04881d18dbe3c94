"""Pre-game features: lagged rolling, season and matchup columns per player game.

Every feature of a game uses only the player's earlier games, ordered by
``game_date`` then ``game_id``. The windows run over a player's whole timeline,
for which the logs are shuffled once, with the columns in use only; timelines too
long for that can be cut into date chunks (see ``timeline_features``). The team
ratings are folded into a per-game row before they meet the logs, so the logs meet
games and ratings in a single join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast import STATS
from formcast.functions.columns import flag, is_home, opponent

ROLL_COLUMNS = ("pts", "min", "fga", "reb", "ast", "fg3m")
SEASON_COLUMNS = ("pts", "min", "reb", "ast", "fg3m")
ROLL_WINDOWS = (5, 10)
REST_CAP = 7
COLD_START_GAMES = 10

CONTEXT_COLUMNS = (
    "games_played_season", "rest_days", "is_back_to_back", "is_home",
    "opp_def_rating_roll10", "opp_pace_roll10", "is_cold_start",
)

FEATURE_COLUMNS = (
    "player_id", "game_id", "game_date", "season",
    *[f"roll{n}_{c}" for c in ROLL_COLUMNS for n in ROLL_WINDOWS],
    *[f"season_avg_{c}" for c in SEASON_COLUMNS],
    "games_played_season", "rest_days", "is_back_to_back", "is_home",
    "opp_def_rating_roll10", "opp_pace_roll10", "is_cold_start",
    *STATS,
)


def stat_inputs(stat: str) -> list[str]:
    """Model inputs of a stat: its own windows, the minutes windows, the context,
    and for points the two shot-attempt windows."""
    cols = [f"roll5_{stat}", f"roll10_{stat}", f"season_avg_{stat}",
            "roll5_min", "roll10_min", "season_avg_min"]
    if stat == "pts":
        cols += ["roll5_fga", "roll10_fga"]
    return cols + list(CONTEXT_COLUMNS)


def newest_first(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col("game_date").desc(), F.col("game_id").desc())


def games_as_of(games: DataFrame, as_of: dt.date | Column | None) -> DataFrame:
    return games if as_of is None else games.where(F.col("game_date") <= F.lit(as_of))


def game_sides(games: DataFrame) -> DataFrame:
    """Two rows per game, one per team, with home flag and opponent (one scan)."""
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(1).alias("is_home"),
                 F.col("away_team_id").alias("opp_team_id")),
        F.struct(F.col("away_team_id").alias("team_id"), F.lit(0).alias("is_home"),
                 F.col("home_team_id").alias("opp_team_id")),
    )
    return (games.select("game_id", "game_date", "season", F.inline(sides))
            .select("team_id", "game_id", "game_date", "season", "is_home", "opp_team_id"))


def player_logs_as_of(logs: DataFrame, games: DataFrame, as_of=None) -> DataFrame:
    """Logs with game date, season, home flag and opponent, up to ``as_of``."""
    g = games_as_of(games, as_of).select("game_id", "game_date", "season", "home_team_id", "away_team_id")
    j = logs.join(g, "game_id", "inner")
    home = is_home("team_id", "home_team_id")
    return j.select(
        "player_id", "game_id", "team_id", "game_date", "season",
        home.alias("is_home"),
        opponent(home, "home_team_id", "away_team_id").alias("opp_team_id"),
        "min", "pts", "reb", "ast", "fg3m", "fga",
    )


def team_logs_as_of(team_logs: DataFrame, games: DataFrame, as_of=None) -> DataFrame:
    """Team ratings of games known by ``as_of``; logs of unknown games drop out."""
    g = games_as_of(games, as_of).select("game_id")
    return team_logs.join(g, "game_id", "left_semi").select("team_id", "game_id", "def_rating", "pace")


def game_context(games: DataFrame, team_logs: DataFrame, as_of=None) -> DataFrame:
    """One row per game with both sides' defensive rating and pace.

    Folding the two team logs into the game row lets the logs meet games and
    ratings in a single join.
    """
    g = games_as_of(games, as_of).select("game_id", "game_date", "season", "home_team_id", "away_team_id")
    tl = team_logs.select("team_id", "game_id", "def_rating", "pace")
    per_game = (tl.join(g.select("game_id", "home_team_id", "away_team_id"), "game_id")
                .groupBy("game_id")
                .agg(F.max(F.when(F.col("team_id") == F.col("home_team_id"), F.col("def_rating"))).alias("home_def"),
                     F.max(F.when(F.col("team_id") == F.col("home_team_id"), F.col("pace"))).alias("home_pace"),
                     F.max(F.when(F.col("team_id") == F.col("away_team_id"), F.col("def_rating"))).alias("away_def"),
                     F.max(F.when(F.col("team_id") == F.col("away_team_id"), F.col("pace"))).alias("away_pace"),
                     F.max(F.when(F.col("team_id") == F.col("home_team_id"), 1)).alias("has_home"),
                     F.max(F.when(F.col("team_id") == F.col("away_team_id"), 1)).alias("has_away")))
    return g.join(per_game, "game_id", "left")


def logs_in_context(logs: DataFrame, games: DataFrame, team_logs: DataFrame, as_of=None) -> DataFrame:
    """player_logs_as_of plus the opponent's ratings for the same game."""
    ctx = game_context(games, team_logs, as_of)
    j = logs.join(ctx, "game_id", "inner")
    home = is_home("team_id", "home_team_id")
    return j.select(
        "player_id", "game_id", "team_id", "game_date", "season",
        home.alias("is_home"),
        opponent(home, "home_team_id", "away_team_id").alias("opp_team_id"),
        F.when(home == 1, F.col("away_def")).otherwise(F.col("home_def")).alias("opp_def_rating_roll10"),
        F.when(home == 1, F.col("away_pace")).otherwise(F.col("home_pace")).alias("opp_pace_roll10"),
        "min", "pts", "reb", "ast", "fg3m", "fga",
    )


HALO = max(ROLL_WINDOWS)
_CHUNK = "_chunk"
_KIND_HALO, _KIND_ROW, _KIND_CARRY = 0, 1, 2


def _exact(c: str) -> Column:
    """A season-sum operand whose sums are exact, so season means do not depend
    on the order in which partial sums meet: counts of points and the like as
    longs, fractional minutes as decimals."""
    return F.col(c).cast("decimal(38,18)" if c == "min" else "long")


def _chunk_of(date: Column, chunk_days: int) -> Column:
    return F.floor(F.datediff(date, F.lit(dt.date(1970, 1, 1))) / chunk_days).cast("int")


def _halo_rows(rows: DataFrame) -> DataFrame:
    """For every chunk, the player's last ``HALO`` games before it.

    The newest ``HALO`` games of each chunk are kept with a row-number limit,
    which Spark also applies on each map task before the shuffle; only those
    move on, to a per-player window over chunks, where the previous ``HALO``
    chunks hold every game a chunk can look back to (a chunk holds at least
    one game).
    """
    keys = ["player_id", _CHUNK]
    newest = Window.partitionBy(*keys).orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    tails = (rows.select(*keys, "game_date", "game_id", *ROLL_COLUMNS)
             .withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= HALO)
             .groupBy(*keys)
             .agg(F.collect_list(F.struct("game_date", "game_id", *ROLL_COLUMNS)).alias("_tail")))
    earlier = Window.partitionBy("player_id").orderBy(_CHUNK).rowsBetween(-HALO, -1)
    prev = tails.select(*keys, F.array_sort(F.flatten(F.collect_list("_tail").over(earlier))).alias("_prev"))
    last = F.slice("_prev", F.greatest(F.size("_prev") - HALO + 1, F.lit(1)), HALO)
    return prev.select(*keys, F.inline(last)).withColumn("_kind", F.lit(_KIND_HALO))


def _carry_rows(rows: DataFrame) -> DataFrame:
    """For every chunk and season in it, the season's sums and value counts
    over the player's earlier chunks. Chunk sums combine map-side; only one
    row per (player, season, chunk) moves on."""
    keys = ["player_id", "season", _CHUNK]
    per = rows.groupBy(*keys).agg(
        *[F.sum(_exact(c)).alias(f"_s_{c}") for c in SEASON_COLUMNS],
        *[F.count(c).alias(f"_n_{c}") for c in SEASON_COLUMNS])
    before = Window.partitionBy("player_id", "season").orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per.select(*keys,
                         *[F.sum(f"_s_{c}").over(before).alias(f"_s_{c}") for c in SEASON_COLUMNS],
                         *[F.sum(f"_n_{c}").over(before).alias(f"_n_{c}") for c in SEASON_COLUMNS])
    return carried.where(F.col("_n_pts").isNotNull()).withColumn("_kind", F.lit(_KIND_CARRY))


def _window_features(lane: Window, season_means: dict[str, Column], season_games: Column) -> list[Column]:
    """The window features of a row from its place in ``lane``, the player's games
    in order, and from the means and the count of its season so far."""
    roll = [F.avg(c).over(lane.rowsBetween(-n, -1)).alias(f"roll{n}_{c}") for c in ROLL_COLUMNS for n in ROLL_WINDOWS]
    gp = season_games.cast("int")
    gap = F.datediff(F.col("game_date"), F.lag("game_date").over(lane))
    rest = F.when(gap > REST_CAP, REST_CAP).otherwise(gap).cast("int")
    return [*roll, *[mean.alias(f"season_avg_{c}") for c, mean in season_means.items()],
            gp.alias("games_played_season"), flag(gp < COLD_START_GAMES).alias("is_cold_start"),
            rest.alias("rest_days"), flag(rest == 1).alias("is_back_to_back")]


def timeline_features(base: DataFrame, chunk_days: int | None = None, partitions: int | None = None,
                      materialize: bool = True) -> DataFrame:
    """``base`` rows plus every window feature: rolling means, season means,
    season game counter, cold-start flag, rest days and back-to-back flag.

    Each feature of a game uses only the player's earlier games, ordered by
    ``game_date`` then ``game_id``. By default rows are shuffled once, by player,
    and only the columns that the features in use need are moved. A player's games
    are read in order and never held in memory as a whole.

    With ``chunk_days``, timelines are cut into chunks of so many days and rows are
    dealt by (player, chunk), so that one very long timeline spreads over many tasks;
    that moves and stores the rows several times. Each chunk then receives its halo
    (the player's last games before it, for the rolling frames and the rest gap) and
    one carry row per season (sums and counts of the earlier chunks, for the season
    means). ``materialize`` keeps the rows that these come from in the checkpoint
    folder instead of computing them again for each. Features are the same either way.
    """
    if chunk_days is None:
        # Shuffled ahead of the windows, or Spark would work out the exact minutes first and move them too.
        rows = base.repartition(*([partitions] if partitions else []), "player_id")
        lane, season = (Window.partitionBy(*keys).orderBy("game_date", "game_id") for keys in (["player_id"], ["player_id", "season"]))
        before = season.rowsBetween(Window.unboundedPreceding, -1)
        n_of = {c: F.count(c).over(before) for c in SEASON_COLUMNS}
        means = {c: F.when(n_of[c] > 0, F.sum(_exact(c)).over(before).cast("double") / n_of[c]) for c in SEASON_COLUMNS}
        return rows.select(*base.columns, *_window_features(lane, means, n_of["pts"]))
    rows = base.withColumn(_CHUNK, _chunk_of(F.col("game_date"), chunk_days))
    if materialize:
        # The joined rows feed three branches; cut them once in the cluster's
        # shared checkpoint folder instead of joining the logs to games three times.
        rows = rows.checkpoint(eager=True)
    real = rows.withColumn("_kind", F.lit(_KIND_ROW)).withColumns(
        {**{f"_s_{c}": _exact(c) for c in SEASON_COLUMNS},
         **{f"_n_{c}": F.col(c).isNotNull().cast("long") for c in SEASON_COLUMNS}})
    # One shuffle by (player, chunk) serves both window specs below, whose
    # partition keys extend it.
    stacked = (real.unionByName(_halo_rows(rows), allowMissingColumns=True)
               .unionByName(_carry_rows(rows), allowMissingColumns=True)
               .repartition(*([partitions] if partitions else []), "player_id", _CHUNK))
    lane = Window.partitionBy("player_id", _CHUNK, F.col("_kind") == _KIND_CARRY).orderBy("game_date", "game_id")
    season_lane = F.when(F.col("_kind") != _KIND_HALO, F.col("season"))
    ws = (Window.partitionBy("player_id", _CHUNK, season_lane)
          .orderBy(F.col("_kind").desc(), "game_date", "game_id")
          .rowsBetween(Window.unboundedPreceding, -1))
    n_of = {c: F.sum(f"_n_{c}").over(ws) for c in SEASON_COLUMNS}
    means = {c: F.when(n_of[c] > 0, F.sum(f"_s_{c}").over(ws).cast("double") / n_of[c]) for c in SEASON_COLUMNS}
    out = stacked.select(*base.columns, "_kind", *_window_features(lane, means, F.coalesce(n_of["pts"], F.lit(0))))
    return out.where(F.col("_kind") == _KIND_ROW).drop("_kind")


ROLL_OUTPUT = [f"roll{n}_{c}" for n in ROLL_WINDOWS for c in ROLL_COLUMNS]
SEASON_OUTPUT = [*[f"season_avg_{c}" for c in SEASON_COLUMNS], "games_played_season", "is_cold_start"]


def rolling_means(pl: DataFrame, partitions: int | None = None) -> DataFrame:
    return timeline_features(pl, partitions=partitions).select("player_id", "game_id", *ROLL_OUTPUT)


def season_means(pl: DataFrame, partitions: int | None = None) -> DataFrame:
    return timeline_features(pl, partitions=partitions).select("player_id", "game_id", *SEASON_OUTPUT)


def games_played(pl: DataFrame, partitions: int | None = None) -> DataFrame:
    """Season game counter: earlier same-season games with points recorded, and
    the cold-start flag below ``COLD_START_GAMES``."""
    return timeline_features(pl, partitions=partitions).select("player_id", "game_id", "season", "games_played_season", "is_cold_start")


def matchup_context(pl: DataFrame) -> DataFrame:
    """Home flag and opponent of each player game, from the player's team."""
    return pl.select("player_id", "game_id", "team_id", "is_home", "opp_team_id")


def rest_days(pl: DataFrame, partitions: int | None = None) -> DataFrame:
    return timeline_features(pl, partitions=partitions).select("player_id", "game_id", "rest_days", "is_back_to_back")


def opponent_features(pl: DataFrame, tl: DataFrame) -> DataFrame:
    """Opponent's rating and pace in the same game (nothing is rolled)."""
    t = tl.select(F.col("team_id").alias("opp_team_id"), "game_id",
                  F.col("def_rating").alias("opp_def_rating_roll10"),
                  F.col("pace").alias("opp_pace_roll10"))
    return (pl.select("player_id", "game_id", "opp_team_id")
            .join(t, ["opp_team_id", "game_id"], "left")
            .select("player_id", "game_id", "opp_team_id", "opp_def_rating_roll10", "opp_pace_roll10"))


def defense_form(logs: DataFrame, games: DataFrame, as_of=None, window: int = 10) -> DataFrame:
    """What each team allowed its opponents on average over its previous ``window``
    games: a row per team and game up to ``as_of``, without looking ahead.

    A team allows what the logs of its opponent's players add up to. A game without
    any value keeps its place among the games but is left out of the mean.
    """
    scored = (logs.groupBy("game_id", F.col("team_id").alias("opp_team_id"))
              .agg(*[F.sum(F.col(s).cast("long")).alias(f"_{s}") for s in STATS]))
    before = Window.partitionBy("team_id").orderBy("game_date", "game_id").rowsBetween(-window, -1)
    return (game_sides(games_as_of(games, as_of)).join(scored, ["game_id", "opp_team_id"], "left")
            .select("team_id", "game_id", "game_date", "season", "opp_team_id", *[F.avg(f"_{s}").over(before).alias(f"allowed{window}_{s}") for s in STATS]))


def build_features(logs: DataFrame, games: DataFrame, team_logs: DataFrame, as_of=None,
                   chunk_days: int | None = None, partitions: int | None = None) -> DataFrame:
    """The 32-column pre-game feature matrix, one row per player game."""
    base = logs_in_context(logs, games, team_logs, as_of)
    return timeline_features(base, chunk_days, partitions).select(*FEATURE_COLUMNS)


def _stat_row(stat: str) -> Column:
    """One stat's target and inputs under stat-neutral names; shot attempts
    are inputs of points only and NULL for the other stats."""
    fga = ([F.col("roll5_fga"), F.col("roll10_fga")] if stat == "pts"
           else [F.lit(None).cast("double"), F.lit(None).cast("double")])
    return F.struct(
        F.lit(stat).alias("stat"), F.col(stat).alias("y"),
        F.col(f"roll5_{stat}").alias("roll5_s"), F.col(f"roll10_{stat}").alias("roll10_s"),
        F.col(f"season_avg_{stat}").alias("season_avg_s"),
        F.col("roll5_min").alias("roll5_min"), F.col("roll10_min").alias("roll10_min"),
        F.col("season_avg_min").alias("season_avg_min"),
        fga[0].alias("roll5_fga"), fga[1].alias("roll10_fga"),
        *[F.col(c).alias(c) for c in CONTEXT_COLUMNS],
    )


STAT_SET_COLUMNS = ("stat", "player_id", "game_id", "game_date", "y", "roll5_s", "roll10_s", "season_avg_s",
                    "roll5_min", "roll10_min", "season_avg_min", "roll5_fga", "roll10_fga", *CONTEXT_COLUMNS)


def stat_feature_set(features: DataFrame, stats=STATS) -> DataFrame:
    """Every feature row once per stat, with that stat's target and model inputs.

    All stats come out of one scan of the feature matrix (an ``inline`` of one
    struct per stat), so stacking four stats never recomputes the matrix.
    """
    rows = F.array(*[_stat_row(s) for s in stats])
    return features.select("player_id", "game_id", "game_date", F.inline(rows)).select(*STAT_SET_COLUMNS)


def is_complete() -> Column:
    """Target and every input of the row's stat present (shot attempts only for points)."""
    common = ["y", "roll5_s", "roll10_s", "season_avg_s", "roll5_min", "roll10_min", "season_avg_min",
              *CONTEXT_COLUMNS]
    cond = F.lit(True)
    for c in common:
        cond = cond & F.col(c).isNotNull()
    fga = F.col("roll5_fga").isNotNull() & F.col("roll10_fga").isNotNull()
    return cond & ((F.col("stat") != "pts") | fga)


def player_seasons(logs: DataFrame, games: DataFrame, as_of=None) -> DataFrame:
    """One row per player and season up to ``as_of``: games, mean minutes, first
    date, and the latest game with its date and the player's team."""
    g = games_as_of(games, as_of).select("game_id", "game_date", "season")
    return (logs.select("player_id", "game_id", "team_id", "min").join(g, "game_id").groupBy("player_id", "season")
            .agg(F.count(F.lit(1)).alias("n_games"), F.avg("min").alias("avg_min"), F.min("game_date").alias("first_date"),
                 F.max(F.struct("game_date", "game_id", "team_id")).alias("latest")))


def rows_for_latest(logs: DataFrame, games: DataFrame, as_of=None, seasons: DataFrame | None = None) -> DataFrame:
    """The logs that each player's newest feature row, or the next one, depends on:
    the seasons that can hold one of the player's ``HALO + 1`` newest games, and the
    latest season in any case. Features of the newest rows computed from these equal
    those computed from the whole history.

    A season drops out once the seasons that began after its end hold enough games.
    ``seasons`` is ``player_seasons`` of these players, if it is at hand already.
    """
    seasons = player_seasons(logs, games, as_of) if seasons is None else seasons
    each = F.struct("season", "n_games", "first_date", F.col("latest.game_date").alias("last_date"))
    own = seasons.groupBy("player_id").agg(F.collect_list(each).alias("all"))  # a player's few seasons

    def later(s: Column) -> Column:
        return F.aggregate(F.filter("all", lambda t: t["first_date"] > s["last_date"]), F.lit(0).cast("long"), lambda n, t: n + t["n_games"])

    needed = own.select("player_id", F.inline(F.filter("all", lambda s: later(s) <= HALO))).select("player_id", "season")
    g = games_as_of(games, as_of).select("game_id", "season")
    return logs.join(g, "game_id").join(needed, ["player_id", "season"], "left_semi").select(*logs.columns)


def complete_cases(features: DataFrame, stat: str | None = None) -> DataFrame:
    """Training rows: feature rows with the target and all of the stat's inputs
    present, for one stat or (``stat=None``) all four in one pass."""
    stats = STATS if stat is None else (stat,)
    return stat_feature_set(features, stats).where(is_complete())


def feature_profile(features: DataFrame) -> DataFrame:
    """Rows, distinct players and missing share of every feature column, in one pass."""
    cols = list(FEATURE_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_distinct("player_id").alias("n_players")]
    aggs += [F.sum(F.col(c).isNull().cast("long")).alias(f"miss_{i}") for i, c in enumerate(cols)]
    one = features.agg(*aggs)
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"miss_{i}").alias("missing"))
                      for i, c in enumerate(cols)])
    return (one.select("n_rows", "n_players", F.inline(stack))
            .select("column_name", "n_rows", "n_players",
                    F.round(F.try_divide(F.col("missing").cast("double"), F.col("n_rows")), 3).alias("missing_frac")))


def baseline_mae(features: DataFrame) -> DataFrame:
    """MAE of the season-mean and 10-game-mean baselines for each stat, one pass."""
    aggs = []
    for s in STATS:
        for b in ("season_avg", "roll10"):
            err = F.abs(F.col(s) - F.col(f"{b}_{s}"))
            aggs += [F.avg(err).alias(f"{s}__{b}_mae"), F.count(err).alias(f"{s}__{b}_n")]
    one = features.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(s).alias("stat"),
        F.col(f"{s}__season_avg_mae").alias("season_avg_mae"),
        F.col(f"{s}__season_avg_n").alias("n_season_avg"),
        F.col(f"{s}__roll10_mae").alias("roll10_mae"),
        F.col(f"{s}__roll10_n").alias("n_roll10")) for s in STATS])
    return (one.select(F.inline(rows))
            .withColumn("low_sample", (F.col("n_season_avg") < 100) | (F.col("n_roll10") < 100)))
