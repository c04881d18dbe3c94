"""Analytical reads for every player and prop line at once: recent history,
hit rates, form snapshots, the prediction slate and its combos, and counts.

Per-line reports join a ``prop_lines`` table to each player's capped history
(at most 35 games), so the work per line is bounded whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast import ALL_STATS, COMBOS, STATS
from formcast.functions.columns import stat_value
from formcast.operators import features as ft

HISTORY_LIMIT = 35
HIT_WINDOWS = (5, 10, 15, 30)
BAND_BOUNDS = (40.0, 50.0, 60.0, 75.0)
SERIES_SIZES = (5, 10, 15, 20, 30)

HISTORY_COLUMNS = ("player_id", "game_id", "rn", "game_date", "season", "opp_team_id",
                   "pts", "reb", "ast", "fg3m", "fga", "minutes")


def player_history(pl: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Each player's newest ``limit`` games across seasons; rn = 1 is the newest.

    Filtering on row_number lets Spark cut each player's rows to ``limit``
    before the shuffle (a window group limit).
    """
    rn = F.row_number().over(ft.newest_first("player_id"))
    return (pl.withColumn("rn", rn).where(F.col("rn") <= limit)
            .select("player_id", "game_id", F.col("rn").cast("int").alias("rn"), "game_date", "season",
                    "opp_team_id", "pts", "reb", "ast", "fg3m", "fga", F.col("min").alias("minutes")))


def played(history: DataFrame) -> DataFrame:
    """History rows with minutes above 0 (NULL counts as 0); rn is kept."""
    return history.where(F.coalesce(F.col("minutes"), F.lit(0.0)) > 0)


def stat_rows(stats=ALL_STATS) -> Column:
    """An inline-able array of (stat, observed value) over pts, reb, ast, fg3m."""
    return F.array(*[F.struct(F.lit(s).alias("stat"), stat_value(s, zero_missing=True).alias("value"))
                     for s in stats])


def combo_actuals(history: DataFrame) -> DataFrame:
    """Observed value of every stat and combo per history game; missing parts count as 0."""
    return history.select("player_id", "game_id", F.inline(stat_rows())).select(
        "player_id", "game_id", "stat", F.col("value").cast("int").alias("value"))


def _history_values(history: DataFrame) -> DataFrame:
    return history.select("player_id", "rn", "game_date", "game_id", "opp_team_id",
                          F.inline(stat_rows())).withColumn("value", F.col("value").cast("int"))


def _numbered(lines: DataFrame) -> DataFrame:
    """Give each line row an id so repeated rows stay separate outputs."""
    return lines.withColumn("_line", F.monotonically_increasing_id())


def _pct(cond: Column, within: Column) -> Column:
    hits = F.sum(F.when(within & cond, 1).otherwise(0))
    n = F.sum(F.when(within, 1).otherwise(0))
    return F.round(F.try_divide(hits * 100.0, n), 1)


def hit_rates(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Percent of recent games strictly above each line: newest 5, 10, 15, 30,
    against the line's opponent, and over the whole capped history."""
    vals = _history_values(history)
    ln = _numbered(lines)
    j = ln.join(vals, ["player_id", "stat"], "left")
    above = F.col("value") > F.col("line")
    present = F.col("rn").isNotNull()
    aggs = [_pct(above, present & (F.col("rn") <= n)).alias(f"l{n}") for n in HIT_WINDOWS]
    aggs.append(F.when(F.first(F.col("_opp")).isNull(), F.lit(None).cast("double"))
                .otherwise(_pct(above, present & (vals["opp_team_id"] == F.col("_opp")))).alias("h2h"))
    aggs.append(_pct(above, present).alias("szn"))
    j = j.withColumn("_opp", ln["opp_team_id"])
    out = j.groupBy("_line", "player_id", "stat", "line", F.col("_opp").alias("opp_team_id")).agg(*aggs)
    return out.select("player_id", "stat", "line", "opp_team_id", *[f"l{n}" for n in HIT_WINDOWS], "h2h", "szn")


def hit_rate_bands(rates: DataFrame) -> DataFrame:
    """One row per hit rate and window, with its band 1-5 (NULL rate, NULL band)."""
    windows = [f"l{n}" for n in HIT_WINDOWS] + ["h2h", "szn"]
    long = rates.select("player_id", "stat", "line", F.inline(F.array(*[
        F.struct(F.lit(w).alias("window"), F.col(w).alias("rate")) for w in windows])))
    r = F.col("rate")
    band = (F.when(r.isNull(), None).when(r >= BAND_BOUNDS[3], 5).when(r >= BAND_BOUNDS[2], 4)
            .when(r >= BAND_BOUNDS[1], 3).when(r >= BAND_BOUNDS[0], 2).otherwise(1))
    return long.select("player_id", "stat", "line", "window", "rate", band.cast("int").alias("band"))


def slate_date(predictions: DataFrame):
    row = predictions.agg(F.max("prediction_date")).first()
    return row[0] if row else None


def recent_form(logs: DataFrame, games: DataFrame, before) -> DataFrame:
    """Per player over games strictly before ``before``: mean points of the newest
    10 games, last game date and last team.

    Logs are shuffled before they are ranked: a task that reads compressed logs gets
    many more rows than it could sort in memory."""
    g = games.where(F.col("game_date") < F.lit(before)).select("game_id", "game_date")
    pl = logs.select("player_id", "game_id", "team_id", "pts").join(g, "game_id").repartition("player_id")
    rn = F.row_number().over(ft.newest_first("player_id"))
    top = pl.withColumn("_rn", rn).where(F.col("_rn") <= 10)
    return top.groupBy("player_id").agg(
        F.avg("pts").alias("roll10_pts"),
        F.max(F.struct("game_date", "game_id", "team_id")).alias("_l")).select(
        "player_id", "roll10_pts", F.col("_l.game_date").alias("last_game_date"),
        F.col("_l.team_id").alias("last_team_id"))


def opponent_season_stats(team_logs: DataFrame, games: DataFrame) -> DataFrame:
    """Each team's mean defensive rating and pace over the current season's games."""
    current = games.agg(F.max(F.struct("game_date", "season")).alias("m")).select(F.col("m.season").alias("season"))
    g = games.join(current, "season", "left_semi").select("game_id")
    means = (team_logs.join(g, "game_id", "left_semi").groupBy("team_id")
             .agg(F.round(F.avg("def_rating"), 1).alias("def_rating"), F.round(F.avg("pace"), 1).alias("pace")))
    return means.where(F.col("def_rating").isNotNull())


def _source_column(stat: str) -> str:
    if stat in COMBOS:
        return "reb" if stat == "ra" else "pts"
    return stat


def feature_snapshot(played_history: DataFrame) -> DataFrame:
    """Recent-form figures per player and stat from played games, leaving out
    each player's newest played game (the snapshot lags one game)."""
    rn2 = F.row_number().over(ft.newest_first("player_id"))
    base = played_history.withColumn("_pos", rn2).where(F.col("_pos") >= 2).withColumn("_pos", F.col("_pos") - 1)
    newest_season = F.max(F.struct(F.col("game_date"), F.col("game_id"), F.col("season"))).over(
        Window.partitionBy("player_id"))
    base = base.withColumn("_cur", F.col("season") == newest_season["season"])
    aggs = []
    for c in ("pts", "reb", "ast", "fg3m", "minutes", "fga"):
        aggs += [F.avg(F.when(F.col("_pos") <= 5, F.col(c))).alias(f"r5_{c}"),
                 F.avg(F.when(F.col("_pos") <= 10, F.col(c))).alias(f"r10_{c}"),
                 F.avg(F.when(F.col("_cur"), F.col(c))).alias(f"sa_{c}")]
    aggs.append(F.sum(F.when(F.col("_cur"), 1).otherwise(0)).cast("int").alias("gps"))
    per = base.groupBy("player_id").agg(*aggs)
    none = F.lit(None).cast("double")
    rows = F.array(*[F.struct(
        F.lit(s).alias("stat"),
        F.col(f"r5_{_source_column(s)}").alias("roll5"),
        F.col(f"r10_{_source_column(s)}").alias("roll10"),
        F.col(f"sa_{_source_column(s)}").alias("season_avg"),
        F.col("r5_minutes").alias("roll5_min"),
        F.col("r10_minutes").alias("roll10_min"),
        (F.col("r5_fga") if s == "pts" else none).alias("roll5_fga"),
        (F.col("r10_fga") if s == "pts" else none).alias("roll10_fga")) for s in ALL_STATS])
    out = per.select("player_id", "gps", F.inline(rows))
    means = ("roll5", "roll10", "season_avg", "roll5_min", "roll10_min", "roll5_fga", "roll10_fga")
    return out.select("player_id", "stat", *[F.bround(F.col(m), 1).alias(m) for m in means],
                      F.col("gps").alias("games_played_season"),
                      F.when(F.col("gps") < ft.COLD_START_GAMES, 1).otherwise(0).alias("is_cold_start"))


def recent_series(lines: DataFrame, played_history: DataFrame, combo_preds: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` played games per line (against its opponent when given),
    each flagged when its value is strictly above ``reference``. That is the line; a
    line of 0 means no line, and games are then compared with the player's
    prediction in ``combo_preds`` (of several, that with the most predicted points),
    or without one with the mean value of those games."""
    if n not in SERIES_SIZES:
        raise ValueError(f"n must be one of {SERIES_SIZES}")
    vals = _history_values(played_history)
    ln = _numbered(lines).withColumnRenamed("opp_team_id", "_opp")
    j = ln.join(vals, ["player_id", "stat"], "inner").where(
        F.col("_opp").isNull() | (F.col("opp_team_id") == F.col("_opp")))
    pos = F.row_number().over(Window.partitionBy("_line").orderBy(F.col("game_date").desc(), F.col("game_id").desc()))
    top = j.withColumn("pos", pos.cast("int")).where(F.col("pos") <= n)
    points = F.max(F.when(F.col("stat") == "pts", F.col("predicted"))).over(Window.partitionBy("model_run_id", "player_id", "game_id"))
    best = (combo_preds.withColumn("_points", points).groupBy("player_id", "stat")
            .agg(F.max(F.struct("_points", "model_run_id", "game_id", "predicted")).alias("_best"))
            .select("player_id", "stat", F.col("_best.predicted").alias("_predicted")))
    mean = F.avg("value").over(Window.partitionBy("_line"))
    ref = F.when(F.col("line") > 0, F.col("line")).otherwise(F.coalesce("_predicted", mean))
    return (top.join(best, ["player_id", "stat"], "left").withColumn("reference", ref)
            .select("player_id", "stat", "line", F.col("_opp").alias("opp_team_id"), "game_id", "pos", "value", "reference",
                    (F.col("value") > F.col("reference")).alias("above")))


def team_labels(sides: DataFrame, teams: DataFrame) -> DataFrame:
    """Abbreviations of team and opponent ('UNK' when unknown) and Home/Away."""
    t = teams.select("team_id", "abbreviation")
    o = teams.select(F.col("team_id").alias("opp_team_id"), F.col("abbreviation").alias("opp_abbreviation"))
    j = sides.join(t, "team_id", "left").join(o, "opp_team_id", "left")
    return j.select("team_id", "game_id",
                    F.coalesce("abbreviation", F.lit("UNK")).alias("team_abbr"),
                    F.coalesce("opp_abbreviation", F.lit("UNK")).alias("opp_abbr"),
                    F.when(F.col("is_home") == 1, "Home").otherwise("Away").alias("venue"))


def known_games(games: DataFrame, schedule: DataFrame) -> DataFrame:
    """Stored games plus scheduled ones, one row per game id; stored rows win."""
    sched = (schedule.groupBy("GAME_ID").agg(F.min(F.struct("HOME_TEAM_ID", "VISITOR_TEAM_ID")).alias("t"))
             .select(F.col("GAME_ID").alias("game_id"), F.col("t.HOME_TEAM_ID").alias("home_team_id"),
                     F.col("t.VISITOR_TEAM_ID").alias("away_team_id")))
    stored = games.select("game_id", "home_team_id", "away_team_id")
    return stored.unionByName(sched.join(stored.select("game_id"), "game_id", "left_anti"))


PRED_COLS = tuple(f"predicted_{s}" for s in STATS)


def slate(predictions: DataFrame, games: DataFrame, schedule: DataFrame, players: DataFrame,
          logs: DataFrame) -> DataFrame:
    """The latest prediction date's rows with player names, recent form,
    matchup and uncapped rest days, highest predicted points first."""
    day = slate_date(predictions)
    preds = predictions.where(F.col("prediction_date") == F.lit(day))
    j = preds.join(known_games(games, schedule), "game_id", "inner")
    j = j.join(players.select("player_id", "full_name"), "player_id", "left")
    j = j.join(recent_form(logs, games, day), "player_id", "left")
    home = F.when(F.col("last_team_id") == F.col("home_team_id"), 1).otherwise(0)
    out = j.select(
        "model_run_id", "player_id", "game_id", "prediction_date",
        F.coalesce(F.col("full_name"), F.col("player_id").cast("string")).alias("player_name"),
        *[F.round(F.col(c), 1).alias(c) for c in PRED_COLS],
        F.round(F.col("roll10_pts"), 1).alias("roll10_pts"),
        home.alias("is_home"),
        F.when(home == 1, F.col("away_team_id")).otherwise(F.col("home_team_id")).alias("opp_team_id"),
        F.datediff(F.col("prediction_date"), F.col("last_game_date")).alias("rest_days"))
    return out.orderBy(F.col("predicted_pts").desc_nulls_last(), "player_id", "game_id", "model_run_id")


def combo_predictions(slate_rows: DataFrame) -> DataFrame:
    """Predicted value of every stat and combo from the rounded slate values;
    a missing part gives NULL."""
    def value(s: str) -> Column:
        if s in COMBOS:
            total = None
            for p in COMBOS[s]:
                total = F.col(f"predicted_{p}") if total is None else total + F.col(f"predicted_{p}")
            return F.bround(total, 1)
        return F.col(f"predicted_{s}")
    rows = F.array(*[F.struct(F.lit(s).alias("stat"), value(s).alias("predicted")) for s in ALL_STATS])
    return slate_rows.select("model_run_id", "player_id", "game_id", F.inline(rows))


def top_predictions(predictions: DataFrame, stat: str = "pts", k: int = 20) -> DataFrame:
    """The k highest predictions of ``stat`` on the latest prediction date."""
    if stat not in STATS:
        raise ValueError(f"stat must be one of {STATS}")
    day = slate_date(predictions)
    c = F.col(f"predicted_{stat}")
    order = [c.desc_nulls_last(), F.col("player_id").asc(), F.col("game_id").asc(), F.col("model_run_id").asc()]
    top = (predictions.where(F.col("prediction_date") == F.lit(day))
           .select("model_run_id", "player_id", "game_id", c.alias("predicted"))
           .orderBy(*[o if i else F.col("predicted").desc_nulls_last() for i, o in enumerate(order)]).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("predicted").desc_nulls_last(), "player_id", "game_id",
                                              "model_run_id"))
    return top.select(rank.cast("int").alias("rank"), "model_run_id", "player_id", "game_id", "predicted")


def coverage_summary(universe: DataFrame, predictions: DataFrame) -> DataFrame:
    """Universe size by active flag and the slate's date, games and rows, one row."""
    u = universe.agg(F.count(F.lit(1)).alias("universe"),
                     F.count_if(F.col("is_active")).alias("active"),
                     F.count_if(~F.col("is_active")).alias("inactive"))
    day = slate_date(predictions)
    s = predictions.where(F.col("prediction_date") == F.lit(day)).agg(
        F.count_distinct("game_id").alias("slate_games"), F.count(F.lit(1)).alias("slate_rows"))
    return u.join(s, how="inner").select(
        "universe", "active", "inactive", F.lit(day).cast("date").alias("slate_date"), "slate_games", "slate_rows")


STORED_TABLES = ("games", "players", "player_game_logs", "team_game_logs", "model_runs", "predictions")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per stored table, and games per season."""
    parts = [tables[t].agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(t).alias("table_name"), F.lit(None).cast("string").alias("season"), "n") for t in STORED_TABLES]
    parts.append(tables["games"].groupBy("season").agg(F.count(F.lit(1)).alias("n"))
                 .select(F.lit("games").alias("table_name"), "season", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
