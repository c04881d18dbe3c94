"""Warehouse bootstrap, feed reads in every format, and the search's early stopping."""

import os
import tempfile

import pytest
from formcast.plans import ingest
from formcast.sources.feeds import read_feed
from formcast.sources.tables import Warehouse

STORED = ("games", "players", "player_game_logs", "team_game_logs", "model_runs", "predictions")


def test_create_tables_on_empty_folder(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = {r["table_name"]: r for r in ingest.create_tables(spark, empty).collect()}
    assert set(out) == set(STORED)
    assert all(r["created"] and not r["existed"] for r in out.values())
    assert out["player_game_logs"]["n_columns"] == 17


def test_create_tables_keeps_existing(spark, sf001):
    out = ingest.create_tables(spark, sf001).collect()
    assert all(r["existed"] and not r["created"] for r in out)


def test_created_tables_are_readable_and_empty(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root=os.path.join(empty, "wh"))
    wh.create_missing(STORED)
    for name in STORED:
        assert wh[name].count() == 0


def test_read_box_scores_filters(spark, sf001, duck):
    got = ingest.read_box_scores(spark, sf001, season="2025-26", date_from="2026-01-01",
                                 date_to="2026-01-05", season_type="Regular Season").count()
    want = duck.execute("""
        SELECT count(*) FROM box_scores
        WHERE SEASON_YEAR = '2025-26' AND season_type = 'Regular Season'
          AND TRY_CAST(left(GAME_DATE, 10) AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-05'
    """).fetchone()[0]
    assert got == want and got > 0


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_feed_formats_round_trip(spark, sf001, fmt):
    src = ingest.read_roster(spark, sf001)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, f"roster.{fmt}")
    writer = src.write.mode("overwrite")
    if fmt == "csv":
        writer = (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    writer.format(fmt).save(path)
    back = read_feed(spark, path, "roster_feed", fmt)
    assert back.schema == src.schema
    want = src.collect()
    if fmt == "csv":
        # CSV cannot tell an empty text from NULL; both are unparseable years.
        want = [type(r)(*[None if v == "" else v for v in r]) for r in want]
    assert sorted(back.collect(), key=str) == sorted(want, key=str)


def test_current_roster_is_subset(spark, sf001):
    all_ids = {r[0] for r in ingest.read_roster(spark, sf001).select("PERSON_ID").collect()}
    cur = ingest.read_roster(spark, sf001, current_only=True)
    ids = {r[0] for r in cur.select("PERSON_ID").collect()}
    assert ids and ids <= all_ids


def _replay(errors, n_startup, n_warmup):
    """Brute force of the stopping rule: trial t stops at the first step where,
    counting only earlier trials that ran to the end, its best error so far is
    above their median at that step."""
    by_trial = {}
    for trial, step, mae in errors:
        by_trial.setdefault(trial, {})[step] = mae
    stopped_at = {}

    def finished_before(t):
        return [u for u in sorted(by_trial) if u < t and stop_step(u) is None]

    def stop_step(t):
        if t in stopped_at:
            return stopped_at[t]
        done = finished_before(t)
        result = None
        for s in sorted(by_trial[t]):
            best = min(by_trial[t][k] for k in by_trial[t] if k <= s)
            seen = sorted(by_trial[u][s] for u in done if s in by_trial[u])
            if len(done) >= n_startup and s >= n_warmup and seen:
                mid = len(seen) // 2
                median = seen[mid] if len(seen) % 2 else (seen[mid - 1] + seen[mid]) / 2
                if best > median:
                    result = s
                    break
        stopped_at[t] = result
        return result

    return {t: stop_step(t) for t in by_trial}
