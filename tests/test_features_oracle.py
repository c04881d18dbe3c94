import pytest

from formcast.plans import features as q
from tests.compare import assert_same_rows

CASES = [
    (q.season_labels, q.SEASON_LABELS_SQL),
    (q.game_sides, q.GAME_SIDES_SQL),
    (q.player_logs_as_of, q.PLAYER_LOGS_AS_OF_SQL),
    (q.team_logs_as_of, q.TEAM_LOGS_AS_OF_SQL),
    (q.rolling_means, q.ROLLING_MEANS_SQL),
    (q.season_means, q.SEASON_MEANS_SQL),
    (q.rest_days, q.REST_DAYS_SQL),
    (q.games_played, q.GAMES_PLAYED_SQL),
    (q.matchup_context, q.MATCHUP_CONTEXT_SQL),
    (q.opponent_features, q.OPPONENT_FEATURES_SQL),
    (q.defense_form, q.DEFENSE_FORM_SQL),
    (q.build_features, q.BUILD_FEATURES_SQL),
    (q.complete_cases, q.COMPLETE_CASES_SQL),
    (q.stat_feature_set, q.STAT_FEATURE_SET_SQL),
    (q.feature_profile, q.FEATURE_PROFILE_SQL),
    (q.baseline_mae, q.BASELINE_MAE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck, sql)
