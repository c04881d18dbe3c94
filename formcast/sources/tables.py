"""Stored tables as Parquet folders.

A ``Warehouse`` reads each table from its own folder when it has written one,
and otherwise from a read-only seed folder (a prior load, or landed files named
``<table>.parquet``). Writes never touch the seed.

Game-keyed tables are partitioned by ``game_group``, the first five characters
of ``game_id`` (league, season type and season year). Because the partition
derives from the key, an upserted key never moves between partitions, so a
merge rewrites only the partitions its incoming rows fall into. Predictions are
partitioned by ``model_run_id`` for the same reason.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast import schemas

PARTITION_COLUMN = "game_group"

# How each stored table is partitioned on disk: a column over its key.
_PARTITION_KEYS = {
    "games": "game_id",
    "player_game_logs": "game_id",
    "team_game_logs": "game_id",
    "stored_features": "game_id",
    "predictions": "model_run_id",
}


def partition_expr(name: str) -> Column | None:
    key = _PARTITION_KEYS.get(name)
    if key is None:
        return None
    if key == "game_id":
        return F.substring("game_id", 1, 5)
    return F.col(key).cast("string")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage there. The setting is read from the
    session and never invented here: a machine-local folder would be wrong on a
    cluster.
    """
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return ckpt.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint directory for one run's tables."""
    return f"{scratch_root(spark)}/formcast-{label}-{uuid.uuid4().hex[:12]}"


class _FileSystem:
    """Hadoop file system calls, so paths work on HDFS, object stores and local disk."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def delete(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.delete(p, True)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote under ``new_run_folder``."""
    _FileSystem(spark).delete(path)


#: Files that a task of a partitioned write keeps open at most; it sorts the rows of further partitions.
OPEN_FILES = 32
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _files_kept_open(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_OPEN_FILES_SETTING, None)
    spark.conf.set(_OPEN_FILES_SETTING, max(OPEN_FILES, int(before or 0)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES_SETTING)
        else:
            spark.conf.set(_OPEN_FILES_SETTING, before)


def write_partitioned(df: DataFrame, path: str, parts: Sequence[str], mode: str = "overwrite", **options: str) -> None:
    """Write ``df`` as a Parquet folder partitioned by ``parts``.

    Spark would sort the rows of a task by partition first. A task reads up to 128 MB
    of compressed rows, which is gigabytes in memory; there are few partitions, so each
    gets a file that stays open and no row waits.
    """
    with _files_kept_open(df.sparkSession):
        df.write.mode(mode).options(**options).partitionBy(*parts).parquet(path)


class Warehouse:
    """The six stored tables plus landed feeds, by name.

    ``seed`` is a read-only folder; ``root`` is where this warehouse writes. A
    warehouse without ``root`` is read-only.
    """

    def __init__(self, spark: SparkSession, seed: str | None = None, root: str | None = None):
        self.spark = spark
        self.seed = seed.rstrip("/") if seed else None
        self.root = root.rstrip("/") if root else None
        self._fs = _FileSystem(spark)

    # -- reading -----------------------------------------------------------
    def _table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def written(self, name: str) -> bool:
        return self.root is not None and self._fs.exists(self._table_path(name))

    def location(self, name: str) -> str:
        if self.written(name):
            return self._table_path(name)
        if self.seed is None:
            raise FileNotFoundError(f"table {name} has no location")
        for candidate in (f"{self.seed}/{name}.parquet", f"{self.seed}/{name}"):
            if self._fs.exists(candidate):
                return candidate
        raise FileNotFoundError(f"table {name} not found under {self.seed}")

    def exists(self, name: str) -> bool:
        """Whether the table can be read, from this warehouse or its seed."""
        try:
            self.location(name)
            return True
        except FileNotFoundError:
            return False

    def create_missing(self, names) -> list[tuple[str, bool]]:
        """Write an empty table with its fixed schema for every name that has
        no table yet; ``(name, created)`` per name. Fails if a table is still
        missing afterwards."""
        self._require_root()
        out = []
        for name in names:
            created = not self.exists(name)
            if created:
                empty = self.spark.createDataFrame([], schemas.TABLES[name])
                out_df, parts = self._with_partition(name, empty)
                write_partitioned(out_df, self._table_path(name), parts, "errorifexists")
            out.append((name, created))
        missing = [n for n in names if not self.exists(n)]
        if missing:
            raise RuntimeError(f"tables still missing after creation: {missing}")
        return out

    def read(self, name: str) -> DataFrame:
        """The table with its fixed schema; storage-only columns are dropped."""
        schema = schemas.TABLES.get(name)
        reader = self.spark.read
        if schema is not None and self.written(name) and partition_expr(name) is not None:
            # Partition values are key prefixes such as '00225': never infer them as numbers.
            reader = reader.schema(T.StructType(schema.fields + [T.StructField(PARTITION_COLUMN, T.StringType())]))
        df = reader.parquet(self.location(name))
        if schema is None:
            return df.drop(PARTITION_COLUMN)
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    # -- writing -----------------------------------------------------------
    def _require_root(self) -> str:
        if self.root is None:
            raise PermissionError("this warehouse is read-only")
        return self.root

    def _with_partition(self, name: str, df: DataFrame) -> tuple[DataFrame, list[str]]:
        part = partition_expr(name)
        if part is None:
            return df, []
        return df.withColumn(PARTITION_COLUMN, part), [PARTITION_COLUMN]

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the whole table with ``df``.

        ``df`` may read the table itself: rows are first written to a staging
        folder, which is only removed after the table was rewritten from it.
        """
        root = self._require_root()
        target = self._table_path(name)
        out, parts = self._with_partition(name, df)
        if not self._fs.exists(target):
            write_partitioned(out, target, parts)
            return self.read(name)
        staging = f"{root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        write_partitioned(out, staging, parts)
        staged = self.spark.read.schema(out.schema).parquet(staging)
        write_partitioned(staged, target, parts)
        self._fs.delete(staging)
        return self.read(name)

    def replace_partitions(self, name: str, df: DataFrame) -> DataFrame:
        """Rewrite only the partitions that ``df``'s rows fall into.

        ``df`` must hold the complete new content of those partitions. Other
        partitions are not read or rewritten.
        """
        root = self._require_root()
        target = self._table_path(name)
        out, parts = self._with_partition(name, df)
        if not parts or not self._fs.exists(target):
            return self.overwrite(name, df)
        staging = f"{root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        write_partitioned(out, staging, parts)
        staged = self.spark.read.schema(out.schema).parquet(staging)
        write_partitioned(staged, target, parts, partitionOverwriteMode="dynamic")
        self._fs.delete(staging)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        self._require_root()
        target = self._table_path(name)
        if not self._fs.exists(target) and self.seed is not None:
            # First write: carry the seed rows over so the append is not lost.
            try:
                seed_rows = Warehouse(self.spark, seed=self.seed).read(name)
                df = seed_rows.unionByName(df)
            except FileNotFoundError:
                pass
        out, parts = self._with_partition(name, df)
        write_partitioned(out, target, parts, "append")
        return self.read(name)

    def partition_values(self, name: str, df: DataFrame) -> list[str] | None:
        """Distinct partition values of ``df`` for table ``name`` (a handful of seasons or runs)."""
        part = partition_expr(name)
        if part is None:
            return None
        return [r[0] for r in df.select(part.alias("p")).distinct().collect()]

    def read_partitions(self, name: str, values: list[str]) -> DataFrame:
        """Only the given partitions of a written table (pruned at the scan)."""
        schema = schemas.TABLES[name]
        stored = T.StructType(schema.fields + [T.StructField(PARTITION_COLUMN, T.StringType())])
        df = self.spark.read.schema(stored).parquet(self._table_path(name)).where(F.col(PARTITION_COLUMN).isin(values))
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
