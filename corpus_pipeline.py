"""The corpus pipeline: from raw documents to packed training sequences.

``run(spark, root)`` applies the stages in order to the ``documents`` table of a
folder. Every stage gets what its predecessor kept; all but the last return the
columns of ``documents``, so a stage can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.decontamination import benchmark_passages
from formcast.llm.near_duplicates import near_duplicates
from formcast.llm.packing import pack_documents
from formcast.llm.quality import quality_scores
from formcast.llm.storage import broadcast_if_small, saved, table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not among ``ids``; rows without an id stay."""
    ids = saved(ids.select(F.col("doc_id").alias("_out")).where("_out is not null").distinct(), "dropped")
    return docs.join(broadcast_if_small(ids), F.col("doc_id") == F.col("_out"), "left_anti")


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality_scores(docs, table(spark, root, "labels"))
    return _without(docs, scores.groupBy("doc_id").agg(F.max("predicted").alias("best")).where("best = 0"))


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest
    id. Rows that repeat an id are cut to one as well."""
    groups = saved(near_duplicates(docs), "groups")
    kept = _without(docs, groups.where(~F.col("kept")))
    repeated = saved(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(broadcast_if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _without(kept, repeated).unionByName(once.select(kept.columns))


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, benchmark_passages(docs, table(spark, root, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return pack_documents(docs)


STAGES = [("quality", keep_quality), ("near duplicates", keep_distinct),
          ("benchmark decontamination", drop_benchmark), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written to shared storage before the next."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
