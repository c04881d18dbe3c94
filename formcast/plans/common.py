"""Shared plumbing of the warehouse-level queries and jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.sources.tables import Warehouse, new_run_folder


#: Log rows of a task that sorts timelines, about: a feature row takes some 1 KB of memory while it is sorted.
TASK_ROWS = 400_000


def timeline_tasks(logs: DataFrame, task_rows: int = TASK_ROWS) -> int | None:
    """How many tasks the timelines of ``logs`` are dealt to, so that each can sort its
    rows in memory; None where Spark's own number will do. Spark would choose by the
    size of the compressed logs, which are a small part of the feature rows."""
    tasks = logs.count() // task_rows + 1
    return tasks if tasks > logs.sparkSession.sparkContext.defaultParallelism else None


def reader(spark: SparkSession, root: str) -> Warehouse:
    """Read-only view of the tables under ``root``."""
    return Warehouse(spark, seed=root)


def writer(spark: SparkSession, root: str, label: str) -> Warehouse:
    """Tables under ``root`` as the starting state, with writes going to a new
    folder under the cluster's checkpoint directory."""
    return Warehouse(spark, seed=root, root=new_run_folder(spark, label))


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def latest_game_date(games: DataFrame) -> dt.date | None:
    """Greatest stored game date: the default cut-off of every history query."""
    return scalar(games.agg(F.max("game_date")))


def next_slate_date(schedule_feed: DataFrame) -> dt.date | None:
    """First date that still has scheduled (not final) games: the default 'today'."""
    return scalar(schedule_feed.where(F.col("game_status") == "Scheduled").agg(F.min("game_date")))


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
