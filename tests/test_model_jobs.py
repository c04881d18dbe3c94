"""Retraining registers what it searched and validated; scoring and settling jobs."""

import json

import numpy as np
from pyspark.sql import functions as F

from formcast import STATS, schemas
from formcast.operators.features import stat_inputs
from formcast.plans import ingest, models
from formcast.plans.common import writer
from tests.compare import assert_same_rows


def test_settling_fills_once(spark, duck, sf001):
    assert_same_rows(ingest.settle_predictions(spark, sf001), duck, ingest.SETTLE_PREDICTIONS_SQL)
    wh = writer(spark, sf001, "settle")
    first = {r["game_date"]: r for r in ingest.settle_all(wh).collect()}
    stored = wh["predictions"].agg(F.count("actual_pts"), F.sum("actual_pts")).first()
    again = ingest.settle_all(wh).collect()
    assert sum(r["n_filled"] for r in first.values()) > 0 and all(r["n_filled"] == 0 for r in again)
    assert all(r["n_open"] == first[r["game_date"]]["n_open"] for r in again)
    assert wh["predictions"].agg(F.count("actual_pts"), F.sum("actual_pts")).first() == stored


def test_training_rows_are_read_from_the_feature_table(spark, sf001):
    files = models._cases(spark, sf001).inputFiles()
    assert files and all("/features/season=" in f for f in files)


def test_long_histories_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    game = "concat('00225', lpad(string({}), 8, '0')) as game_id"
    tables = {
        "player_game_logs": spark.range(400).selectExpr("id % 100 as player_id", game.format("id div 100"), "1L as team_id", "int(id % 5) as pts"),
        "games": spark.range(4).selectExpr(game.format("id"), "date_add(date'2025-11-01', int(id)) as game_date", "'2025-26' as season",
                                           "1L as home_team_id", "2L as away_team_id"),
        "team_game_logs": spark.range(4).selectExpr("2L as team_id", game.format("id"), "110.0D as def_rating"),
    }
    for name, rows in tables.items():
        missing = {f.name: F.lit(None).cast(f.dataType) for f in schemas.TABLES[name].fields if f.name not in rows.columns}
        rows.withColumns(missing).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(models, "TASK_ROWS", 10)
    feats = models.feature_table(writer(spark, str(tmp_path), "features"))
    assert feats.count() == 400 and feats.where("roll5_pts is not null").count() == 300
    assert len({f.rsplit("/part-", 1)[1][:5] for f in feats.inputFiles()}) > 20
