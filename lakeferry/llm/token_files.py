"""Token ids of a corpus as compact binary files.

A file is a series of blocks, each followed by a line feed.  A block holds
consecutive documents in ascending order of their ids:

    "LFTK" | bytes for each token id: 2 or 4 | number of token ids (8 bytes)
    | first document id (8 bytes, signed) | document ids less the first (Elias-Fano)
    | end of each document's token ids (Elias-Fano) | the token ids

Numbers are little-endian.  No two files overlap in their document ids, but for
one id that many rows share.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.llm.elias_fano import EliasFano
from lakeferry.llm.encoding import column_encoder, with_end
from lakeferry.llm.words import row_slices

_HEAD = struct.Struct("<4sBQq")
_MAGIC = b"LFTK"


class TokenBlock(NamedTuple):
    """Documents of one block; `ends` gives any document's token ids without reading the others."""

    first_id: int
    doc_ids: EliasFano
    ends: EliasFano
    ids: np.ndarray

    def document(self, k: int) -> tuple[int, np.ndarray]:
        """The id and the token ids of the block's k-th document."""
        start = self.ends[k - 1] if k else 0
        return self.first_id + self.doc_ids[k], self.ids[start : self.ends[k]]


def write_block(doc_ids: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    first = int(doc_ids[0])
    parts = [EliasFano.encode((doc_ids - first).astype(np.uint64)), EliasFano.encode(offsets[1:])]
    return b"".join([_HEAD.pack(_MAGIC, width, len(ids), first), *(x.tobytes() for x in parts), ids.astype(f"<u{width}").tobytes()])


def read_blocks(data: bytes) -> Iterator[TokenBlock]:
    """The blocks of a file's content."""
    view, at = memoryview(data), 0
    while at < len(view):
        magic, width, n, first = _HEAD.unpack_from(view, at)
        if magic != _MAGIC:
            raise ValueError(f"no token block at byte {at}")
        at += _HEAD.size
        doc_ids, size = EliasFano.frombytes(view[at:])
        at += size
        ends, size = EliasFano.frombytes(view[at:])
        at += size
        yield TokenBlock(first, doc_ids, ends, np.frombuffer(view, f"<u{width}", n, at))
        at += n * width + 1


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", file_blocks: int = 4) -> None:
    """Encode documents and write them to the new folder `path` in ascending order of their ids.

    vocabulary is the text of a tokenizers vocabulary file.  `end_id` follows
    each document.  A null or empty text is the end id alone.  Rows that share
    an id are all written; rows without an id are left out.  A file holds at
    most `file_blocks` blocks of about 2 MB of text, as Spark reads files whole.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(vocabulary)
        for batch in batches:
            for rows in row_slices(batch, 1, most=2 << 20):
                ids, offsets = with_end(*encoder.encode(rows.column(1)), end_id)
                block = write_block(np.asarray(rows.column(0)), offsets, ids)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string")).write.option("maxRecordsPerFile", file_blocks).text(path)


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first document id and the number of token ids of each file."""
    for batch in batches:
        rows = []
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if blocks := list(read_blocks(content.as_buffer())):
                rows.append((path, blocks[0].first_id, sum(len(b.ids) for b in blocks)))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        types = (pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["path", "first", "size"])


def _documents(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The documents of each file; `start` counts from the beginning of the file."""
    names = ["path", "doc_id", "start", "n_tokens", "ids_crc32", "ids"]
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            start = 0
            for block in read_blocks(content.as_buffer()):
                ends = block.ends.decode().astype(np.int64)
                starts = np.append(0, ends[:-1])
                wide = block.ids.astype("<u4")
                sums = np.array([crc32(wide[a:b]) for a, b in zip(starts, ends, strict=True)], dtype=np.int64)
                columns = [block.doc_ids.decode().astype(np.int64) + block.first_id, starts + start, ends - starts, sums]
                arrays = [pa.repeat(path, len(ends)), *map(pa.array, columns)]
                if with_ids:
                    arrays.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(wide.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(arrays, names=names[: len(arrays)])
                start += len(block.ids)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Read documents back from token files.

    Returns doc_id, start (the number of token ids in all documents before it),
    n_tokens, ids_crc32 (of the ids as little-endian unsigned 32-bit integers)
    and, with with_ids=True, ids.
    """
    files = spark.read.format("binaryFile").load(path)
    heads = files.select("path", "content").mapInArrow(_heads, "path string, first long, size long").checkpoint()
    # Files in the order of their documents, whatever their names; offsets add up within ranges of files, then across them.
    placed = heads.repartitionByRange("first", "path").withColumn("part", F.spark_partition_id()).checkpoint()
    ranges = placed.groupBy("part").agg(F.sum("size").alias("total"))
    earlier = (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("earlier")
    running = F.sum("size").over(Window.partitionBy("part").orderBy("first", "path")) - F.col("size")
    begun = placed.withColumn("within", running).join(ranges.select("part", earlier), "part").select("path", (F.col("within") + F.col("earlier")).alias("begun"))
    schema = "path string, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    documents = files.select("path", "content").mapInArrow(lambda b: _documents(b, with_ids), schema)
    return documents.join(begun, "path").withColumn("start", F.col("start") + F.col("begun")).drop("path", "begun")
