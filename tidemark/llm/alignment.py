"""Which tokens of two tokenizers cover the same bytes, counted over all documents.

Where a token of either vocabulary ends together with one of the other, the text falls into groups. Most groups hold
one token of each with the same bytes. A fixed map from one vocabulary to the other knows these pairs beforehand, so
each task counts them in one vector of the vocabulary's length. Only pairs of other groups are shuffled, summed within
each slice of documents first.

A document's sums need the corpus-wide count of each of its pairs. They are looked up once for each slice and pair:
the slice's pairs go to the counts, and the counts come back to the slice. No table of pairs is broadcast, as their
number grows with the corpus; the counts of mapped pairs are bounded by the vocabulary.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import give_back, text_slices
from tidemark.llm.text_pieces import WORD_PATTERN, encoded, read_ranks
from tidemark.session import new_work_dir

#: Bytes of text aligned together; documents of a slice share one list of pairs.
SLICE_BYTES = 8 << 20

#: White space beside a space (there is one before the text), where the vocabularies may cut differently; such a text
#: is encoded whole.
_WHITE = r"[\s\pZ\x{0B}\x{1C}-\x{1F}\x{85}]"
_WHOLE = f"^{_WHITE}|{_WHITE} | {_WHITE}| $"

_ALIGNED = ("slice string, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pieces array<int>, link_ends array<int>, links array<int>, pairs array<long>, times array<long>")
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def token_bytes(piece: str) -> bytes:
    """The bytes that a piece of the second vocabulary stands for."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("\u2581", " ").encode()


def sums_between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values before each end and from the end before it on."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


class Vocabularies:
    """A byte-level vocabulary (A) and one of pieces with byte fallback (B)."""

    def __init__(self, ranks_path: str, model_path: str):
        ranks = read_ranks(ranks_path)
        self.a = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.b_bytes = [token_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array([*map(len, self.b_bytes)])
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        #: The B id with the same bytes as each A id, or -1.
        self.same = np.full(len(self.a_sizes), -1)
        written = {token: i for i, token in enumerate(self.b_bytes) if not (self.b.is_byte(i) or self.b.is_control(i))}
        for token, rank in ranks.items():
            self.a_sizes[rank] = len(token)
            self.same[rank] = written.get(token, -1)
        #: Every id in decimal, followed by a comma, a bar or a semicolon.
        self.decimal = pa.array([f"{i}{end}" for i in range(max(len(self.a_sizes), len(self.b_bytes))) for end in ",|;"])

    def encoded(self, pieces: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The pieces that B can spell, in some order, and the ids of both vocabularies for these, end to end.

        Every piece begins with a space. Those without further white space are encoded in runs, for the same ids.
        """
        plain = [piece for piece in pieces if not re.search(r"\s", piece[1:])]
        runs = [plain[at:at + 50] for at in range(0, len(plain), 50)]
        runs += [[piece] for piece in pieces if re.search(r"\s", piece[1:])]
        spelled, texts, b_ids = [], [], []
        while runs:
            single = []
            for at in range(0, len(runs), 200):  # ids in lists take ten times the memory of arrays
                some = runs[at:at + 200]
                joined = ["".join(run) for run in some]
                for run, text, ids in zip(some, joined, self.b.encode([text[1:] for text in joined], num_threads=1)):
                    if b"".join(map(self.b_bytes.__getitem__, ids)) == text.encode():
                        spelled += run
                        texts.append(text)
                        b_ids.append(np.array(ids, np.uint32))
                    elif len(run) > 1:
                        single += [[piece] for piece in run]
            runs = single
        return spelled, encoded(self.a.encode_ordinary, texts, 200)[0], np.concatenate([np.zeros(0, np.uint32), *b_ids])


class AlignedPieces:
    """The groups and links of distinct pieces of text. All arrays ``..._ends`` have an entry for each piece."""

    def __init__(self, vocabularies: Vocabularies, pieces: list[str]):
        self.spelled, a, b = vocabularies.encoded(pieces)
        ends = np.cumsum([len(piece.encode()) for piece in self.spelled], dtype=np.int64)
        a_stops, b_stops = np.cumsum(vocabularies.a_sizes[a]), np.cumsum(vocabularies.b_sizes[b])
        # Between neighbouring stops of either vocabulary lies one pair of overlapping tokens.
        stops = np.union1d(a_stops, b_stops)
        of_a, of_b = np.searchsorted(a_stops, stops), np.searchsorted(b_stops, stops)
        closes = (a_stops[of_a] == stops) & (b_stops[of_b] == stops) if len(stops) else np.zeros(0, bool)
        group_stops = stops[closes]
        self.a, self.b = a[of_a].astype(np.int64), b[of_b].astype(np.int64)
        opens = np.concatenate([[True], closes[:-1]])[:len(closes)]
        #: Links of groups with one token of each vocabulary and the same bytes, as the map knows them.
        self.mapped = opens & closes & (vocabularies.same[self.a] == self.b)
        self.a_ends = np.searchsorted(a_stops, ends, "right")
        self.b_ends = np.searchsorted(b_stops, ends, "right")
        self.group_ends = np.searchsorted(group_stops, ends, "right")
        self.link_ends = np.searchsorted(stops, ends, "right")
        # Each group's A ids, then its B ids, with what separates them.
        a_group, b_group = np.searchsorted(group_stops, a_stops), np.searchsorted(group_stops, b_stops)
        a_through, b_through = np.searchsorted(a_stops, group_stops, "right"), np.searchsorted(b_stops, group_stops, "right")
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], b_through])[a_group]] = a * np.int64(3) + np.isin(a_stops, group_stops)
        order[np.arange(len(b)) + a_through[b_group]] = b * np.int64(3) + 2 * np.isin(b_stops, group_stops)
        bounds = pa.array(np.concatenate([[0], self.a_ends + self.b_ends]), pa.int32())
        written = pa.ListArray.from_arrays(bounds, vocabularies.decimal.take(pa.array(order)))
        self.texts = pc.binary_join(written, "").to_pylist()


def cut(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces, each after a space, all rows' piece numbers end to end and each row's offsets; empty rows have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    whole = pc.match_substring_regex(texts, _WHOLE)
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    coded = lists.flatten().dictionary_encode()
    later = texts.filter(whole).dictionary_encode()
    codes = np.asarray(coded.indices).astype(np.int64)
    offsets = np.asarray(lists.offsets, np.int64)
    codes[offsets[:-1][np.asarray(whole)]] = np.asarray(later.indices) + len(coded.dictionary)
    filled = np.repeat(np.asarray(pc.binary_length(texts)) > 0, np.diff(offsets))
    rows = np.concatenate([[0], np.cumsum(filled)])[offsets]
    return [" " + word for word in [*coded.dictionary.to_pylist(), *later.dictionary.to_pylist()]], codes[filled], rows


def aligned(docs: DataFrame, ranks_path: str, model_path: str, id_column: str, text_column: str) -> DataFrame:
    """Each document's groups, and each slice's pairs with their counts in it.

    The first row of a slice holds its pieces' links: numbers below the size of vocabulary A are mapped pairs, further
    ones the slice's own ``pairs``. A last row without a slice has the task's counts of mapped pairs.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = Vocabularies(ranks_path, model_path)
        mapped = np.zeros(len(vocabularies.same), np.int64)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            yield aligned_slice(vocabularies, batch, mapped)
            give_back()
        ids = np.flatnonzero(mapped)
        if len(ids):
            yield pa.record_batch([
                *(pa.nulls(1, kind) for kind in (pa.string(), *[pa.int64()] * 5, pa.string(), *[pa.list_(pa.int32())] * 3)),
                pa.array([ids << 32 | vocabularies.same[ids]]), pa.array([mapped[ids]])], _ALIGNED_NAMES)

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(work, _ALIGNED)


def aligned_slice(vocabularies: Vocabularies, batch: pa.RecordBatch, mapped: np.ndarray) -> pa.RecordBatch:
    """The rows of one slice of documents; adds its links of mapped pairs to ``mapped``."""
    pieces, codes, rows = cut(batch.column("text"))
    found = AlignedPieces(vocabularies, pieces)
    place = {piece: k for k, piece in enumerate(found.spelled)}
    codes = np.array([place.get(piece, -1) for piece in pieces], np.int64)[codes]
    # A text with a piece that B cannot spell has no tokens at all.
    spoilt = sums_between(codes < 0, rows[1:]) > 0
    codes = codes[~np.repeat(spoilt, np.diff(rows))]
    rows = np.concatenate([[0], np.cumsum(np.where(spoilt, 0, np.diff(rows)))])
    times = np.repeat(np.bincount(codes, minlength=len(found.spelled)),
                      np.diff(np.concatenate([[0], found.link_ends])))
    mapped += np.bincount(found.a[found.mapped], times[found.mapped], len(mapped)).astype(np.int64)
    pairs, own = np.unique((found.a << 32 | found.b)[~found.mapped], return_inverse=True)
    links = found.a.copy()
    links[~found.mapped] = own + len(mapped)
    counts = [sums_between(np.diff(np.concatenate([[0], ends]))[codes], rows[1:])
              for ends in (found.a_ends, found.b_ends, found.group_ends, found.link_ends)]
    written = ("".join(map(found.texts.__getitem__, codes[a:b].tolist()))[:-1] for a, b in zip(rows, rows[1:]))
    rest = [None] * (len(batch) - 1)
    once = [found.link_ends, links, pairs, np.bincount(own, times[~found.mapped], len(pairs)).astype(np.int64)]
    return pa.record_batch([
        pa.array([uuid.uuid4().hex] * len(batch)), batch.column("id"), *map(pa.array, counts),
        pa.array([sha256(text.encode()).hexdigest() if text else "" for text in written]),
        pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(codes, pa.int32())),
        *(pa.array([values, *rest], pa.list_(kind))
          for values, kind in zip(once, (pa.int32(), pa.int32(), pa.int64(), pa.int64())))],
        _ALIGNED_NAMES)


_ALIGNED_NAMES = [field.split()[0] for field in _ALIGNED.split(", ")]


def align(docs: DataFrame, ranks_path: str, model_path: str, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Align the tokens of every document under two vocabularies.

    Columns: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups`` and of ``n_links`` (pairs of tokens
    that share bytes), ``n_best`` (links whose pair is the commonest of its B id in all documents), ``count_sum`` (over
    links, how often their pair is linked in all documents) and ``groups_sha256`` (of all groups' ids). Vocabulary A
    gets the text after a space, as B puts one there itself.

    Null and empty texts, and those that B cannot spell byte for byte, have zeros and an empty digest. Repeated rows
    count each. An empty table gives no rows. Other columns are left out, whatever their names. Very long texts are
    aligned whole, as a slice of their own.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "alignment")
    aligned(docs, ranks_path, model_path, id_column, text_column).write.parquet(f"{folder}/aligned")
    stored = spark.read.parquet(f"{folder}/aligned")
    counted = stored.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("n"))
    counted.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts").withColumn("b", F.col("pairs").bitwiseAND(0xFFFFFFFF))
    # One row for each id of B at most, so this side can be broadcast.
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(F.broadcast(highest), "b").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    mapped = stored.where("slice IS NULL").select(F.explode("pairs").alias("pairs")).distinct()
    # At most one row for each id of A.
    known = counts.join(F.broadcast(mapped), "pairs").toPandas()
    vocabulary = len(Vocabularies(ranks_path, model_path).same)
    values = np.zeros((2, vocabulary), np.int64)
    values[:, known["pairs"].to_numpy(np.int64) >> 32] = known[["best", "n"]].to_numpy(np.int64).T
    looked_up = (stored.where("slice IS NOT NULL").select(F.col("slice").alias("of"), F.posexplode("pairs").alias("place", "pairs"))
                 .join(counts, "pairs").select("of", "place", "best", "n"))

    def summed(of_slice: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(found["place"]))
        own = np.array([np.asarray(found[name].cast(pa.int64()))[order] for name in ("best", "n")])
        first = of_slice.filter(pc.is_valid(of_slice["links"]))
        links = np.asarray(first["links"].combine_chunks().flatten())
        ends = np.asarray(first["link_ends"].combine_chunks().flatten())
        lists = of_slice["pieces"].combine_chunks()
        codes, rows = np.asarray(lists.flatten()), np.cumsum(np.asarray(pc.list_value_length(lists)), dtype=np.int64)
        sums = [sums_between(sums_between(np.concatenate(pair)[links], ends)[codes], rows) for pair in zip(values, own)]
        return pa.table([*(of_slice[name] for name in ("doc_id", *_COUNTS)), *map(pa.array, sums), of_slice["groups_sha256"]],
                        ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"])

    rows = stored.where("slice IS NOT NULL").drop("pairs", "times")
    return rows.groupBy("slice").cogroup(looked_up.groupBy("of")).applyInArrow(
        summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                "groups_sha256 string")


def run_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align all documents under a byte-level vocabulary and one of pieces."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    return align(spark.read.parquet(f"{folder}/documents.parquet"), *files)
