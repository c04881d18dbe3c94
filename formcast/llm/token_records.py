"""Token ids in length-delimited binary record files, with an offset index.

A record frames one document:

    uint64  length of the body
    uint32  masked checksum of those eight bytes
    body    int64 doc_id, uint8 flags, then the ids (16 bits each if all fit, else 32)
    uint32  masked checksum of the body
    byte    line feed

All integers are little-endian. The checksum is CRC-32, rotated right by 15 bits
plus a constant, so that a checksum stored inside a body doesn't look valid
itself. Spark's text writer writes the files (one record a line, whatever bytes
it holds), so commits, retries and every file system that Spark knows work as
usual. Documents lie in ascending doc_id order over all files. The index is a
Parquet table with a row for each record: file, offset, size. Training jobs
shuffle the index and read records by it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.scan import chunks
from formcast.llm.storage import broadcast_if_small, table
from formcast.llm.tokens import encoder, vocabulary
from formcast.sources.tables import new_run_folder

#: Text bytes that go to one file; a file is read back as a whole by one task.
FILE_BYTES = 12 << 20
_HEAD = struct.Struct("<QI")
_BODY = struct.Struct("<qB")
_NO_ID, _WIDE = 1, 2
INDEX = "file string, offset long, size long, doc_id long, n_tokens long, ids_crc32 long, ids_before long"


def masked(data: bytes | memoryview) -> int:
    """Masked CRC-32 of ``data``."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """A record without its closing line feed."""
    wide = len(ids) > 0 and int(ids.max()) > 0xFFFF
    body = _BODY.pack(doc_id or 0, _NO_ID * (doc_id is None) + _WIDE * wide) + ids.astype("<u4" if wide else "<u2").tobytes()
    size = struct.pack("<Q", len(body))
    return size + struct.pack("<I", masked(size)) + body + struct.pack("<I", masked(body))


def records(data: bytes | memoryview) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """``(offset, size, doc_id, ids)`` of every record of a file, checked."""
    at = 0
    while at < len(data):
        length, check = _HEAD.unpack_from(data, at)
        end = at + _HEAD.size + length
        body = data[at + _HEAD.size:end]
        if check != masked(data[at:at + 8]) or struct.unpack_from("<I", data, end)[0] != masked(body):
            raise ValueError(f"damaged record at byte {at}")
        doc_id, flags = _BODY.unpack_from(body)
        ids = np.frombuffer(body, "<u4" if flags & _WIDE else "<u2", offset=_BODY.size)
        yield at, end + 5 - at, None if flags & _NO_ID else doc_id, ids
        at = end + 5


def _frames(contents: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(contents).encode
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for chunk in chunks(batch.column("text")):
                framed = [frame(ids[row], np.append(tokens, np.uint32(end_id))) for row, tokens in enumerate(encode(chunk), chunk.first)]
                yield pa.RecordBatch.from_arrays([pa.array(framed, pa.binary())], names=["value"])

    return run


def write_token_records(docs: DataFrame, folder: str, end_id: int = 2, tokenizer: str | None = None) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; NULL text counts as empty) and write
    record files to the new folder ``folder``, in ascending doc_id order (rows
    without an id first, equal ids by text). Each document ends with ``end_id``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    (texts.repartitionByRange(int(size // FILE_BYTES) + 1, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_frames(vocabulary(tokenizer), end_id), "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\n").text(folder))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
            rows, before = [], 0
            for at, size, doc_id, ids in records(memoryview(content.as_buffer())):
                rows.append((at, size, doc_id, len(ids), zlib.crc32(ids.astype("<u4")), before))
                before += len(ids)
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(rows)), *columns],
                    names=["file", "offset", "size", "doc_id", "n_tokens", "ids_crc32", "ids_before"])


def write_offset_index(spark: SparkSession, folder: str, index: str) -> DataFrame:
    """Scan the record files of ``folder``, check every record, write their
    offsets to the new Parquet folder ``index`` and return that table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    files.mapInArrow(_entries, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


def read_token_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name (any part of it, in any
    order): ``doc_id`` and ``ids``. Only files that it names are opened."""
    spark = index.sparkSession
    names = [r.file for r in index.select("file").distinct().collect()]
    if not names:
        return spark.createDataFrame([], "doc_id long, ids array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [next(records(r.as_py())) for r in batch.column("record")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[2] for r in found], pa.int64()), pa.array([r[3].astype(np.int64) for r in found], pa.list_(pa.int64()))],
                names=["doc_id", "ids"])

    files = spark.read.format("binaryFile").load(names).select(F.col("path").alias("file"), "content")
    return (files.join(F.broadcast(index.groupBy("file").agg(F.collect_list(F.struct("offset", "size")).alias("at"))), "file")
            .select("content", F.explode("at").alias("at"))
            .select(F.expr("substring(content, cast(at.offset as int) + 1, cast(at.size as int))").alias("record"))
            .mapInArrow(run, "doc_id long, ids array<long>"))


def document_token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token records, read the files back, and report each
    document's place in the whole id stream, length and checksum."""
    folder = new_run_folder(spark, "records")
    write_token_records(table(spark, root, "documents"), f"{folder}/files")
    index = write_offset_index(spark, f"{folder}/files", f"{folder}/index")
    earlier = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("file").agg(F.sum("n_tokens").alias("n"))  # one row per file
             .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start")))
    return (index.join(broadcast_if_small(files), "file")
            .select("doc_id", (F.col("file_start") + F.col("ids_before")).alias("start"), "n_tokens", "ids_crc32"))
