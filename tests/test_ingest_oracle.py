import pytest

from formcast.plans import ingest as q
from tests.compare import assert_same_rows

CASES = [
    (q.read_box_scores, q.READ_BOX_SCORES_SQL),
    (q.read_roster, q.READ_ROSTER_SQL),
    (q.read_team_ratings, q.READ_TEAM_RATINGS_SQL),
    (q.career_overlap, q.CAREER_OVERLAP_SQL),
    (q.normalize_roster, q.NORMALIZE_ROSTER_SQL),
    (q.normalize_box_scores, q.NORMALIZE_BOX_SCORES_SQL),
    (q.merge_feeds, q.MERGE_FEEDS_SQL),
    (q.derive_games, q.DERIVE_GAMES_SQL),
    (q.dropped_games, q.DROPPED_GAMES_SQL),
    (q.logs_with_valid_game, q.LOGS_WITH_VALID_GAME_SQL),
    (q.reconcile_feed, q.RECONCILE_FEED_SQL),
    (q.upsert_games, q.UPSERT_GAMES_SQL),
    (q.upsert_player_logs, q.UPSERT_PLAYER_LOGS_SQL),
    (q.load_roster, q.LOAD_ROSTER_SQL),
    (q.upsert_players, q.UPSERT_PLAYERS_SQL),
    (q.team_game_ratings, q.TEAM_GAME_RATINGS_SQL),
    (q.upsert_team_logs, q.UPSERT_TEAM_LOGS_SQL),
    (q.read_schedule, q.READ_SCHEDULE_SQL),
    (q.backfill_actuals, q.BACKFILL_ACTUALS_SQL),
    (q.ingest_day, q.INGEST_DAY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck, sql)
