"""Byte-level BPE as relational work: each partition encodes and decodes with recursive SQL in DuckDB.

A word starts as one token per byte. Token-position rows join the table of merges; each step contracts
every unfinished word's leftmost pair of the lowest rank, until no pair of any word can merge. Very long
words contract several such pairs in a step where the result is the same. Decoding
joins the ids with the vocabulary and puts each text's bytes together in order.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text_arrays import text_slices
from tidemark.llm.text_pieces import WORD_PATTERN, coded_pieces, flat, gather, read_ranks

#: Words contracted together; bounds the rows that one recursion holds.
WORDS_AT_ONCE = 100_000

#: Rows decoded together.
ROWS_AT_ONCE = 1024

#: Tokens from which on a word contracts all its pairs of the lowest rank in one step.
LONG_WORD = 256

#: ``best`` is a pair's rank times this, plus its place in the word, so the least is leftmost among the lowest.
PLACES = 1 << 40

CONTRACT_WORDS = f"""
WITH RECURSIVE step(word, ids, live) AS (
    SELECT word, ids, true FROM words WHERE len(ids) < {LONG_WORD}
    UNION ALL
    SELECT s.word,
           CASE WHEN best IS NULL THEN ids
                ELSE ids[:best % {PLACES} - 1] || [(best // {PLACES})::INT] || ids[best % {PLACES} + 2:] END,
           best IS NOT NULL
    FROM step s LEFT JOIN (
        SELECT word, min(merged::BIGINT * {PLACES} + place) AS best
        FROM (SELECT word, unnest(ids[:-2]) AS first, unnest(ids[2:]) AS second,
                     generate_subscripts(ids[2:], 1) AS place
              FROM step WHERE live)
        JOIN merges USING (first, second)
        GROUP BY word) pairs ON pairs.word = s.word
    WHERE live)
SELECT word, ids FROM step WHERE NOT live
"""

#: The same for long words, with a row per token. Leftmost first, a pair of the lowest rank follows the other unless
#: both share a token, so a run of neighbouring ones contracts every second. A merge that is not ``calm`` can open a
#: pair of a lower rank, and goes alone.
CONTRACT_LONG_WORDS = f"""
WITH RECURSIVE step(word, place, id, live) AS (
    SELECT word, generate_subscripts(ids, 1), unnest(ids), true FROM words WHERE len(ids) >= {LONG_WORD}
    UNION ALL
    SELECT word, place, coalesce(made, id), best IS NOT NULL
    FROM (
        SELECT *, CASE WHEN hit AND (place = leftmost OR calm AND
                       row_number() OVER (PARTITION BY word, hit, run ORDER BY place) % 2 = 1) THEN best END AS made
        FROM (
            SELECT *, min(place) FILTER (hit) OVER (PARTITION BY word) AS leftmost,
                   place - row_number() OVER (PARTITION BY word, hit ORDER BY place) AS run
            FROM (
                SELECT word, place, id, calm, min(merged) OVER (PARTITION BY word) AS best,
                       coalesce(merged = best, false) AS hit
                FROM (SELECT word, id, lead(id) OVER tokens AS next, row_number() OVER tokens AS place
                      FROM step WHERE live WINDOW tokens AS (PARTITION BY word ORDER BY place))
                LEFT JOIN merges ON first = id AND second = next)))
    QUALIFY lag(made) OVER (PARTITION BY word ORDER BY place) IS NULL)
SELECT word, list(id ORDER BY place) AS ids FROM step WHERE NOT live GROUP BY word
"""

DECODE_IDS = """
SELECT unhex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM (SELECT row, unnest(ids) AS id, generate_subscripts(ids, 1) AS place FROM coded)
JOIN vocabulary USING (id)
GROUP BY row ORDER BY row
"""


def with_merges(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    """A database in this process with all merges that the ranks of a vocabulary allow."""
    merges = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
              for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
    con = duckdb.connect(config={"threads": 1})
    first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
    lowest = np.full(max(ranks.values()) + 1, np.iinfo(np.int32).max)
    np.minimum.at(lowest, first, merged)
    np.minimum.at(lowest, second, merged)
    given = pa.table({"first": first, "second": second, "merged": merged, "calm": lowest[merged] > merged})
    con.register("given", given)
    con.sql("CREATE TABLE merges AS SELECT * FROM given")
    return con


def with_vocabulary(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    """A database in this process with the bytes of each id."""
    con = duckdb.connect(config={"threads": 1})
    con.register("given", pa.table({"id": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks]}))
    con.sql("CREATE TABLE vocabulary AS SELECT * FROM given")
    return con


def encode_words(con: duckdb.DuckDBPyConnection, words: list[str], ranks: dict[bytes, int]) -> pa.ListArray:
    """Each word's ids. A word that is a token itself has that one, as its merges need not lead there."""
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    coded = [word.encode() for word in words]
    found = []
    for at in range(0, len(coded), WORDS_AT_ONCE):
        part = coded[at:at + WORDS_AT_ONCE]
        token = np.array([ranks.get(word, -1) for word in part], np.int32)
        sizes = np.array([*map(len, part)])
        begins = np.cumsum(sizes) - sizes
        ids = byte_ids[np.frombuffer(b"".join(part), np.uint8)]
        ids[begins[token >= 0]] = token[token >= 0]
        keep = np.repeat(token < 0, sizes)
        keep[begins] = True
        bounds = np.concatenate([[0], np.cumsum(np.where(token < 0, sizes, 1))])
        con.register("words", pa.table({
            "word": np.arange(len(part), dtype=np.int32),
            "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[keep], pa.int32()))}))
        done = con.sql(CONTRACT_WORDS).to_arrow_table()
        if np.diff(bounds).max() >= LONG_WORD:
            done = pa.concat_tables([done, con.sql(CONTRACT_LONG_WORDS).to_arrow_table()])
        found.append(done.sort_by("word")["ids"].combine_chunks())
    return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))


def decode_runs(con: duckdb.DuckDBPyConnection, runs: pa.Array) -> list[bytes]:
    """The bytes of each run of ids; a run is given as 32-bit integers end to end."""
    _, offsets, data = runs.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(runs) + 1, runs.offset * 8) // 4
    ids = np.frombuffer(data, np.int32, bounds[-1]) if data and len(runs) else np.zeros(0, np.int32)
    con.register("coded", pa.table({"row": np.arange(len(runs)), "ids": pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.array(ids))}))
    return con.sql(DECODE_IDS).to_arrow_table()["bytes"].to_pylist()


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Whole texts as token ids: ``doc_id``, ``ids``.

    A null or empty text has no ids. Repeated rows stay. Names of special tokens are ordinary text.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_path)
        con, split = with_merges(ranks), regex.compile(WORD_PATTERN)
        for batch in text_slices(batches, "text", 8 << 20):
            pieces, codes, rows = coded_pieces(batch.column("text"))
            numbers: dict[str, int] = {}
            spelled, spans = flat([[numbers.setdefault(word, len(numbers)) for word in
                                    ([piece] if piece.removeprefix(" ").isalpha() else split.findall(piece))]
                                   for piece in pieces])
            words = encode_words(con, list(numbers), ranks)
            ids, places = gather(np.asarray(words.flatten()), np.asarray(words.offsets, np.int64), spelled)
            ids, places = gather(ids, places[spans], codes)
            yield pa.record_batch({"doc_id": batch.column("id").cast(pa.int64()), "ids": pa.ListArray.from_arrays(
                pa.array(places[rows], pa.int32()), pa.array(ids, pa.int32()))})

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(work, "doc_id long, ids array<int>")


def decode(coded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes of each row's ``ids``, beside all other columns of the row; null ids have no bytes.

    Rows are cut where a token begins with a space; each distinct run between cuts is decoded once a batch.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_path)
        con = with_vocabulary(ranks)
        opens = np.zeros(max(ranks.values()) + 1, bool)
        opens[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                lists = pc.fill_null(batch.column("ids"), [])
                ids = np.ascontiguousarray(lists.flatten(), np.int32)
                rows = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(lists), np.int64))])
                runs = np.union1d(np.flatnonzero(opens[ids]), rows)
                distinct = pa.Array.from_buffers(pa.large_binary(), len(runs) - 1, [
                    None, pa.py_buffer(runs * 4), pa.py_buffer(ids)]).dictionary_encode()
                parts = decode_runs(con, distinct.dictionary)
                places = np.searchsorted(runs, rows)
                codes = np.asarray(distinct.indices)
                texts = [b"".join(map(parts.__getitem__, codes[a:b].tolist())) for a, b in zip(places, places[1:])]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                                 [*batch.schema.names, "bytes"])

    return coded.mapInArrow(work, T.StructType([*coded.schema, T.StructField("bytes", T.BinaryType())]))


def run_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode the ids; counts and digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode(spark.read.parquet(f"{folder}/documents.parquet"), path)
    digests = coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                           F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"))
    return decode(digests, path).select("doc_id", "n_tokens", "ids_sha256",
                                        F.sha2("bytes", 256).alias("decoded_sha256"))
