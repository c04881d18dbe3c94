"""Connected components of a link table, wholly as Spark joins and aggregates.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond") hang every node under the smallest node it
can reach. Each round moves at most one row per link, hot nodes are aggregated
before the shuffle, and long chains shrink by half or more per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.storage import saved


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two long columns, in any order and with any repeats.

    Returns ``node, component`` for every node with a link to another one;
    ``component`` is the smallest node of its component. Links with a NULL end
    are ignored.
    """
    a, b = links.columns
    links = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("up")).distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("up").alias("node"), F.col("node").alias("up")))
        least = both.groupBy("node").agg(F.least(F.min("up"), F.first("node")).alias("low"))
        large = (both.where(F.col("up") > F.col("node")).join(least, "node")
                 .select(F.col("up").alias("node"), F.col("low").alias("up")).distinct())
        low = large.groupBy("node").agg(F.min("up").alias("low"))
        small = (large.join(low, "node")
                 .select(F.explode(F.array(F.struct(F.col("up").alias("node"), F.col("low").alias("up")),
                                           F.struct("node", F.col("low").alias("up")))).alias("l"))
                 .select("l.*").where("node != up").distinct())
        links = saved(small, "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("up").alias("component"))
