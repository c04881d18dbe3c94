"""Landed feed files read with their fixed schemas.

Feeds arrive as Parquet, CSV (with a header) or JSON lines; every format is
read with the same declared schema, so nothing is inferred from the data and
the scan can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast import schemas

FORMATS = ("parquet", "csv", "json")


def read_feed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Rows of feed ``name`` (box_scores, roster_feed, team_ratings, schedule_feed)
    from files under ``path`` in format ``fmt``. CSV reads an empty text field
    as NULL, which every feed treats alike (an unparseable value)."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported feed format {fmt!r}; expected one of {FORMATS}")
    reader = spark.read.schema(schemas.TABLES[name])
    if fmt == "csv":
        # Names arrive untrimmed and are cleaned downstream, so keep spaces as landed.
        reader = (reader.option("header", "true").option("mode", "PERMISSIVE")
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    return reader.format(fmt).load(path)
