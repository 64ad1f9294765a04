"""Concatenate and cut: documents become training sequences of one length with no gaps between them.

All documents, each closed by an end id, form one long row of token ids, which is cut every
``length`` ids. Two passes find where a document begins in that row without moving it: each task
numbers the ids of its own documents, then the sum of all earlier tasks' totals shifts them. Only one
total per input partition reaches the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import give_back, text_slices
from tidemark.llm.text_pieces import WORD_PATTERN, coded_pieces, encoded, gather, read_ranks
from tidemark.session import new_work_dir

END_ID = 1

#: Bytes of text encoded together. Larger slices repeat more words, but a task's memory grows with them.
SLICE_BYTES = 4 << 20


def tokenized(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text",
              end_id: int = END_ID) -> DataFrame:
    """Each document's ids with the end id, and how many ids its task wrote before it.

    Columns: ``part`` (the task's partition), ``first`` (ids before the document in that partition),
    ``doc_id``, ``ids`` (little-endian unsigned 32-bit). Special tokens' names in a text are ordinary text.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=read_ranks(ranks_path),
                                       special_tokens={})
        part, done = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "text", SLICE_BYTES):
            ids, ends = closed_ids(vocabulary, batch.column("text"), end_id)
            done += len(ids)
            yield pa.record_batch({
                "part": pa.array(np.full(len(batch), part, np.int32)), "first": pa.array(done - len(ids) + ends[:-1]),
                "doc_id": batch.column("id").cast(pa.int64()), "ids": packed_ids(ids, ends)})
            del ids, ends  # before the next slice is encoded
            give_back()

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(encode, "part int, first long, doc_id long, ids binary")


def closed_ids(vocabulary: tiktoken.Encoding, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, each text closed by the end id, and where each begins and ends."""
    pieces, codes, rows = coded_pieces(texts)
    values, bounds = encoded(vocabulary.encode_ordinary, pieces)
    closed = np.insert(codes, rows[1:], len(pieces))
    ids, places = gather(np.append(values, np.uint32(end_id)), np.append(bounds, bounds[-1] + 1), closed)
    return ids, places[rows + np.arange(len(rows))]


def packed_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each slice of the ids, without copying them."""
    data = np.ascontiguousarray(ids, "<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(bounds * 4, np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def pack(docs: DataFrame, ranks_path: str, length: int = 2048, id_column: str = "doc_id",
         text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Pack documents into sequences of ``length`` ids; one row per piece of a document.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens`` (the document's ids with its end id), ``sequence_id``
    and ``offset`` (where the piece lies). Every sequence but the last is full.

    A null or empty text is its end id alone. Repeated rows, and rows with a null id, are packed each on
    their own. An empty table gives no rows. Other columns are left out, whatever their names.
    """
    spark = docs.sparkSession
    folder = f"{new_work_dir(spark, 'packing')}/ids"
    tokenized(docs, ranks_path, id_column, text_column, end_id).write.parquet(folder)
    stored = spark.read.parquet(folder)
    size = F.octet_length("ids") / 4
    totals = sorted(stored.groupBy("part").agg(F.max(F.col("first") + size).cast("long")).collect())
    before = dict(zip((part for part, _ in totals), accumulate((n for _, n in totals), initial=0)))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            column = batch.column("ids").cast(pa.large_binary())
            bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) // 4
            ids = np.frombuffer(column.buffers()[2], "<u4", bounds[-1] - bounds[0], bounds[0] * 4)
            sizes = np.diff(bounds)
            shift = np.array([before[part] for part in batch.column("part").to_pylist()], np.int64)
            start = shift + np.asarray(batch.column("first"))
            pieces = (start + sizes - 1) // length - start // length + 1
            doc = np.repeat(np.arange(len(batch)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(start[doc], (start[doc] // length + nth) * length)
            local = begin - start[doc]
            ends = np.append((bounds[:-1] - bounds[0])[doc] + local, len(ids))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "start": pa.array(local),
                "length": pa.array(np.diff(ends)), "ids": packed_ids(ids, ends),
                "doc_tokens": pa.array(sizes[doc]), "sequence_id": pa.array(begin // length),
                "offset": pa.array(begin % length)})
        give_back()

    return stored.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents; each piece with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
