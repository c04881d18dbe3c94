"""Replayed days against scoring each day on its own; no look-ahead."""

import datetime as dt

from pyspark.sql import functions as F
from formcast.plans import models
from formcast.plans.common import reader, writer
from tests.conftest import data_dir


def test_later_results_change_no_prediction(spark):
    source = reader(spark, data_dir("sf0.001"))
    day = dt.date(2025, 11, 10)
    later = source["games"].where(F.col("game_date") >= F.lit(day)).select("game_id", F.lit(True).alias("later"))
    changed = source["player_game_logs"].join(later, "game_id", "left").withColumns({c: F.when(F.col("later"), 70).otherwise(F.col(c)) for c in ("pts", "reb")})
    wh = writer(spark, data_dir("sf0.001"), "replay")
    wh.overwrite("player_game_logs", changed.drop("later"))
    for name in ("games", "team_game_logs", "players"):
        wh.overwrite(name, source[name])
    options = {"first": "2025-10-25", "last": "2025-11-12", "retrain_days": 9, "rounds": 5}
    before, after = (models.replay_season(spark, root, **options).where(F.col("game_date") <= F.lit(day)).toPandas()
                     .sort_values(["player_id", "game_id"]).reset_index(drop=True) for root in (data_dir("sf0.001"), wh.root))
    assert len(before) > 0 and before.filter(like="predicted").notna().all().all()
    same = [c for c in before.columns if not c.startswith("actual")]
    assert before[same].round(9).equals(after[same].round(9))
    assert (before.train_end_date < before.game_date).all() and before.train_end_date.nunique() == 2
    assert (after[after.game_date == day].actual_pts.dropna() == 70).all()
