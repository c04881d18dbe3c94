"""Reports on the stored predictions over a warehouse folder, each with the same
result in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast import ALL_STATS, COMBOS, STATS
from formcast.operators import accuracy
from formcast.operators import registry as reg
from formcast.plans.common import reader, timeline_tasks
from formcast.plans.features import _LOGS_AS_OF_SQL
from formcast.plans.reports import _COMBO_RESIDUALS_SQL

ACCURACY_OVER_TIME_SQL = _LOGS_AS_OF_SQL + ", b AS (SELECT player_id, game_id, " + ", ".join(
    f"avg({s}) OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS {s}" for s in STATS) + """
  FROM pl),
pairs AS (""" + " UNION ALL ".join(f"""
  SELECT p.prediction_date, p.model_run_id, '{s}' AS stat, p.predicted_{s} AS predicted,
         {"coalesce(p.actual_pts, l.pts)" if s == "pts" else f"l.{s}"} AS actual, b.{s} AS usual
  FROM predictions p LEFT JOIN player_game_logs l USING (player_id, game_id) LEFT JOIN b USING (player_id, game_id)""" for s in STATS) + """
)
SELECT prediction_date, model_run_id, stat, count(*) AS n, avg(abs(actual - predicted)) AS mae, avg(actual - predicted) AS bias,
       count(usual) AS n_roll10, avg(abs(actual - usual)) AS roll10_mae
FROM pairs WHERE predicted IS NOT NULL AND NOT isnan(predicted) AND actual IS NOT NULL GROUP BY ALL
"""

CALIBRATION_CHECK_SQL = "WITH " + _COMBO_RESIDUALS_SQL + ", d AS (" + " UNION ALL ".join(
    f"SELECT '{s}' AS stat, {' + '.join(f'l.{p}' for p in COMBOS.get(s, (s,)))} - ({' + '.join(f'p.predicted_{p}' for p in COMBOS.get(s, (s,)))}) AS missed "
    "FROM predictions p JOIN player_game_logs l USING (player_id, game_id)" for s in ALL_STATS) + """)
SELECT cr.stat, v.level, count(missed) AS n, 100 * avg(CAST(abs(missed - residual_mean) <= v.z * residual_std AS INTEGER)) AS coverage,
       any_value(residual_std) AS expected_std, stddev_pop(missed) AS observed_std
FROM cr CROSS JOIN (VALUES (50, 0.674490), (80, 1.281552), (95, 1.959964)) v(level, z)
LEFT JOIN d ON d.stat = cr.stat AND missed IS NOT NULL AND NOT isnan(missed) GROUP BY cr.stat, v.level
"""


def accuracy_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Error of the stored predictions per day, model run and stat, beside that of the 10-game mean."""
    wh = reader(spark, root)
    return accuracy.accuracy_over_time(wh["predictions"], wh["player_game_logs"], wh["games"], timeline_tasks(wh["player_game_logs"]))


def calibration_check(spark: SparkSession, root: str) -> DataFrame:
    """How often results fell inside the ranges that the newest residual fits imply."""
    wh = reader(spark, root)
    fits = reg.combo_residuals(reg.latest_residual_params(wh["model_runs"]))
    return accuracy.calibration_check(wh["predictions"], wh["player_game_logs"], fits)
