import pytest

from formcast.plans import reports as q
from tests.compare import assert_same_rows

NAMES = [
    "season_ranks", "qualifying_players", "current_team", "latest_team_ratings", "latest_features",
    "inference_features", "fresh_inference", "coverage_summary", "table_counts", "player_history", "played_games",
    "combo_actuals", "hit_rates", "hit_rate_bands", "recent_form", "opponent_season_stats",
    "feature_snapshot", "recent_series", "team_labels", "slate", "combo_predictions", "top_predictions",
    "active_models", "latest_model_info", "latest_residual_params", "combo_residuals", "over_under",
    "residual_fit",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, duck, sf001, name):
    fn = getattr(q, name)
    sql = getattr(q, name.upper() + "_SQL")
    assert_same_rows(fn(spark, sf001), duck, sql)
