"""What one task holds in memory doesn't grow with the tables."""

import re

import pytest

from formcast.operators import reports as rp
from formcast.plans import features, ingest
from formcast.plans.common import reader, timeline_tasks, writer
from formcast.sources.tables import OPEN_FILES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _executed(spark, since: int = 0) -> list[str]:
    """Plans of the session's queries, without the first ``since``."""
    found = spark._jsparkSession.sharedState().statusStore().executionsList()
    return [found.apply(i).physicalPlanDescription() for i in range(since, found.size())]


def test_partitioned_tables_are_written_without_a_sort(spark, sf001):
    wh, setting = writer(spark, sf001, "unsorted"), "spark.sql.maxConcurrentOutputFileWriters"
    logs, before, seen = wh["player_game_logs"], spark.conf.get(setting, None), len(_executed(spark))
    written = wh.overwrite("player_game_logs", logs)
    plans = [p for p in _executed(spark, seen) if "InsertIntoHadoopFsRelationCommand" in p]
    assert plans and not any("Sort" in p for p in plans)
    assert spark.conf.get(setting, None) == before
    assert written.exceptAll(logs).isEmpty() and written.count() == logs.count()


def test_more_partitions_than_open_files(spark, tmp_path):
    wh = writer(spark, str(tmp_path), "many")
    runs = spark.range(5 * OPEN_FILES).selectExpr(
        "id as prediction_id", "id as model_run_id", "id as player_id", "'g' as game_id", "date'2025-11-01' as prediction_date", "1.0D as predicted_pts",
        "2.0D as predicted_reb", "3.0D as predicted_ast", "4.0D as predicted_fg3m", "int(null) as actual_pts").coalesce(1)
    assert wh.overwrite("predictions", runs).exceptAll(runs).isEmpty() and wh["predictions"].count() == 5 * OPEN_FILES


def test_recent_form_ranks_after_the_shuffle(spark, sf001):
    wh = reader(spark, sf001)
    plan = _plan(rp.recent_form(wh["player_game_logs"], wh["games"], "2026-01-01"))
    below = plan.rsplit("Exchange hashpartitioning(player_id", 1)[1]
    assert "Sort" in plan and "WindowGroupLimit" not in below and "player_id ASC" not in re.sub(r"\s+", " ", below)


def test_only_awaited_logs_are_grouped(spark, sf001):
    seen = len(_executed(spark))
    ingest.settle_predictions(spark, sf001)
    grouped = [p for p in _executed(spark, seen) if "partial_max(pts" in p]
    assert grouped and all(re.search(r"keys \[2\][^\n]*\n(Right keys[^\n]*\n)?Join type: LeftSemi", p) for p in grouped)


@pytest.mark.parametrize("query", ["rolling_means", "season_means", "rest_days", "games_played", "stat_feature_set"])
def test_timelines_are_dealt_by_rows(spark, sf001, monkeypatch, query):
    monkeypatch.setattr(features, "timeline_tasks", lambda logs: timeline_tasks(logs, logs.count() // 36))
    assert re.search(r"hashpartitioning\(player_id#\d+L?, 37\)", _plan(getattr(features, query)(spark, sf001)))


def test_short_timelines_are_left_to_spark(spark):
    assert timeline_tasks(spark.range(100), 10) == 11 and timeline_tasks(spark.range(100)) is None
