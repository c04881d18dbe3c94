"""formcast: player-statistic forecasting on Spark.

Loads raw box-score feeds into keyed Parquet tables, builds lagged per-player
features with window functions, trains one MLlib regressor per statistic under
walk-forward validation, scores upcoming games and reports hit rates and
over/under probabilities for every player at once.

Layout:
  sources    typed scans of landed feeds and stored tables, table writes
  functions  column expressions (season labels, rounding, normal CDF, combos)
  operators  DataFrame -> DataFrame transforms (features, ingest, merges, reports)
  plans      jobs and queries over a warehouse folder, taking (spark, root)
  streaming  the incremental feed load as a Structured Streaming job
"""

STATS = ("pts", "reb", "ast", "fg3m")
COMBOS = {"pr": ("pts", "reb"), "pa": ("pts", "ast"), "ra": ("reb", "ast"), "pra": ("pts", "reb", "ast")}
ALL_STATS = STATS + tuple(COMBOS)
