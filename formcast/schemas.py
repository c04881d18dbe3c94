"""Fixed schemas of the stored tables and the landed feeds.

Every read projects onto these types, so game ids are never re-typed (they
carry leading zeros) and NaN handling happens once, at the feed boundary.
"""

from pyspark.sql import types as T

MEASURES = ("pts", "reb", "ast", "stl", "blk", "tov", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "plus_minus")


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


GAMES = _struct(
    ("game_id", T.StringType()),
    ("game_date", T.DateType()),
    ("season", T.StringType()),
    ("home_team_id", T.LongType()),
    ("away_team_id", T.LongType()),
)

PLAYERS = _struct(
    ("player_id", T.LongType()),
    ("full_name", T.StringType()),
    ("position", T.StringType()),
    ("is_active", T.BooleanType()),
)

PLAYER_GAME_LOGS = _struct(
    ("player_id", T.LongType()),
    ("game_id", T.StringType()),
    ("team_id", T.LongType()),
    ("min", T.DoubleType()),
    *[(m, T.IntegerType()) for m in MEASURES],
)

TEAM_GAME_LOGS = _struct(
    ("team_id", T.LongType()),
    ("game_id", T.StringType()),
    ("def_rating", T.DoubleType()),
    ("off_rating", T.DoubleType()),
    ("pace", T.DoubleType()),
)

MODEL_RUNS = _struct(
    ("run_id", T.LongType()),
    ("trained_at", T.TimestampType()),
    ("train_end_date", T.DateType()),
    ("cv_mae", T.DoubleType()),
    ("baseline_mae", T.DoubleType()),
    ("params_json", T.StringType()),
    ("artifact_path", T.StringType()),
    ("stat", T.StringType()),
    ("residual_mean", T.DoubleType()),
    ("residual_std", T.DoubleType()),
)

PREDICTIONS = _struct(
    ("prediction_id", T.LongType()),
    ("model_run_id", T.LongType()),
    ("player_id", T.LongType()),
    ("game_id", T.StringType()),
    ("prediction_date", T.DateType()),
    ("predicted_pts", T.DoubleType()),
    ("predicted_reb", T.DoubleType()),
    ("predicted_ast", T.DoubleType()),
    ("predicted_fg3m", T.DoubleType()),
    ("actual_pts", T.IntegerType()),
)

FEED_MEASURES = ("MIN", "PTS", "REB", "AST", "STL", "BLK", "TOV", "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "PLUS_MINUS")

BOX_SCORES = _struct(
    ("PLAYER_ID", T.LongType()),
    ("GAME_ID", T.StringType()),
    ("TEAM_ID", T.LongType()),
    ("GAME_DATE", T.StringType()),
    ("SEASON_YEAR", T.StringType()),
    ("MATCHUP", T.StringType()),
    *[(m, T.DoubleType()) for m in FEED_MEASURES],
    ("season_type", T.StringType()),
    ("ingested_at", T.TimestampType()),
)

ROSTER_FEED = _struct(
    ("PERSON_ID", T.LongType()),
    ("DISPLAY_FIRST_LAST", T.StringType()),
    ("ROSTERSTATUS", T.IntegerType()),
    ("FROM_YEAR", T.StringType()),
    ("TO_YEAR", T.StringType()),
)

TEAM_RATINGS = _struct(
    ("TEAM_ID", T.LongType()),
    ("season", T.StringType()),
    ("DEF_RATING", T.DoubleType()),
    ("OFF_RATING", T.DoubleType()),
    ("PACE", T.DoubleType()),
)

SCHEDULE_FEED = _struct(
    ("GAME_ID", T.StringType()),
    ("HOME_TEAM_ID", T.LongType()),
    ("VISITOR_TEAM_ID", T.LongType()),
    ("game_date", T.DateType()),
    ("game_status", T.StringType()),
)

TEAMS = _struct(
    ("team_id", T.LongType()),
    ("abbreviation", T.StringType()),
    ("team_name", T.StringType()),
    ("league_id", T.LongType()),
)

PROP_LINES = _struct(
    ("player_id", T.LongType()),
    ("stat", T.StringType()),
    ("line", T.DoubleType()),
    ("opp_team_id", T.LongType()),
)

_FORM = ("pts", "min", "fga", "reb", "ast", "fg3m")
_INT_FEATURES = ("games_played_season", "rest_days", "is_back_to_back", "is_home")

FEATURES = _struct(
    ("player_id", T.LongType()),
    ("game_id", T.StringType()),
    ("game_date", T.DateType()),
    ("season", T.StringType()),
    *[(f"roll{n}_{c}", T.DoubleType()) for c in _FORM for n in (5, 10)],
    *[(f"season_avg_{c}", T.DoubleType()) for c in _FORM if c != "fga"],
    *[(c, T.IntegerType()) for c in _INT_FEATURES],
    ("opp_def_rating_roll10", T.DoubleType()),
    ("opp_pace_roll10", T.DoubleType()),
    *[(c, T.IntegerType()) for c in ("is_cold_start", "pts", "reb", "ast", "fg3m")],
)

TABLES = {
    "games": GAMES,
    "players": PLAYERS,
    "player_game_logs": PLAYER_GAME_LOGS,
    "team_game_logs": TEAM_GAME_LOGS,
    "model_runs": MODEL_RUNS,
    "predictions": PREDICTIONS,
    "box_scores": BOX_SCORES,
    "roster_feed": ROSTER_FEED,
    "team_ratings": TEAM_RATINGS,
    "schedule_feed": SCHEDULE_FEED,
    "teams": TEAMS,
    "prop_lines": PROP_LINES,
    "stored_features": FEATURES,
}

# Keys of the stored tables; merges keep them unique.
KEYS = {
    "games": ("game_id",),
    "players": ("player_id",),
    "player_game_logs": ("player_id", "game_id"),
    "team_game_logs": ("team_id", "game_id"),
    "model_runs": ("run_id",),
    "predictions": ("model_run_id", "player_id", "game_id"),
    "stored_features": ("player_id", "game_id"),
}
