"""The refreshed feature table equals a full build, whatever the feed corrected."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from formcast.operators import features as ft
from formcast.plans import ingest
from formcast.plans.common import writer
from tests.conftest import data_dir


def rounded(df):
    return df.select(*[F.round(c, 7).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def same(a, b):
    return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


def assert_table_is_full_build(wh):
    want = rounded(ft.build_features(wh["player_game_logs"], wh["games"], wh["team_game_logs"])).checkpoint()
    own = rounded(wh["stored_features"]).checkpoint()
    assert own.count() == want.count() and own.exceptAll(want).count() == 0


def test_feed_refresh_equals_full_build_and_repeats_nothing(spark):
    wh = writer(spark, data_dir("sf0.01"), "refresh")
    before = ft.build_features(wh["player_game_logs"], wh["games"], wh["team_game_logs"]).checkpoint()
    found = ingest.refresh_stored_features(wh, wh["box_scores"]).checkpoint()
    assert_table_is_full_build(wh)
    added = wh["stored_features"].join(before, ["player_id", "game_id"], "left_anti").count()
    assert found.where("status = 'added' and size(changed) = 0").count() == added > 0
    assert found.where("status = 'changed' and size(changed) > 0").count() == found.count() - added > 0
    again = found.where("status = 'changed'").select("player_id", "game_id", "changed").join(before, ["player_id", "game_id"]).first()
    now = wh["stored_features"].where((F.col("player_id") == again.player_id) & (F.col("game_id") == again.game_id)).first()
    assert again.changed == sorted(c for c in ft.FEATURE_COLUMNS if c not in ("player_id", "game_id") and not same(now[c], again[c]))
    assert ingest.refresh_stored_features(wh, wh["box_scores"]).count() == 0
