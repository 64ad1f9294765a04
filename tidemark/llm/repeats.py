"""Repeated passages, found by a distributed merge sort of suffixes, and cut out.

A passage of ``LENGTH`` bytes is repeated if the same bytes begin anywhere else. Every such window is tied to
one anchor in it, chosen by content alone, so equal windows have equal anchors at equal places. Only the
suffixes at anchors are sorted, each with the bytes before it that its windows also cover:

1. Anchors whose next ``PREFIX`` bytes occur once in the corpus have no repeated window and drop out.
2. Equal texts at the other anchors are counted by a 64-bit hash. All windows of a text that occurs twice are
   repeated, and where an anchor has a single text, nothing else is.
3. Of the other texts, each task sorts its suffixes into runs and sends them front-coded: a suffix without the
   beginning that it shares with the one before.
4. A loser tree merges the runs of a bucket. It keeps the known common prefix of each contender with the
   last winner and compares only the bytes behind it.
5. The common prefixes of neighbours in the merged order say which suffixes share how many bytes. Those that also
   share enough bytes before the anchor have a window in common.
6. What is repeated in a text is so in all its copies.

Where one anchor has so many different texts that no task should hold them all, they are split among buckets, and
Spark counts their windows by hash over all buckets.
"""

from __future__ import annotations

import pickle
from bisect import bisect
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text_arrays import byte_column, mix, powers, text_slices
from tidemark.session import new_work_dir

#: Length of a passage, and of the beginning of a suffix that must occur twice.
LENGTH, PREFIX = 200, 73

#: Places of an anchor within a window: the passage's length less the prefix's, and one more.
PLACES = LENGTH - PREFIX + 1

#: Suffixes merged in one bucket, about.
BUCKET_SUFFIXES = 25_000

#: Different texts at one anchor that stay in one bucket; more are split.
PART_SUFFIXES = 5_000

#: Texts whose windows are hashed in one call, as hashing takes many times their bytes.
TEXTS_AT_ONCE = 4096

#: Bytes of one text searched for anchors together; that takes many times as much memory.
PIECE_BYTES = 2 << 20

#: What is known of documents is broadcast to their texts up to this many bytes; above, texts are shuffled.
BROADCAST_BYTES = 64 << 20

_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def range_hashes(data: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """A hash of the ``length`` bytes from each start; every start may have its own length."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data))[:len(data)], out=sums[1:])
    return mix((sums[starts + length] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def anchors(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows that lie in one row: anchors, their hashes, and the first and last window of each.

    A window's anchor is the place in it whose next ``PREFIX`` bytes hash lowest, the leftmost of equals.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none.view(np.uint64), none, none
    hashes = range_hashes(data, np.arange(len(data) - PREFIX + 1), PREFIX)
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < PLACES:  # the lowest of twice as many places each time
        step = min(span, PLACES - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    inside = np.zeros(len(data) + 1, np.int64)
    sizes = np.diff(rows)
    full = sizes >= LENGTH
    np.add.at(inside, rows[:-1][full], 1)
    np.add.at(inside, rows[1:][full] - LENGTH + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside)[:len(lowest)])
    if not len(windows):
        return none, none.view(np.uint64), none, none
    places = (lowest[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (places[1:] != places[:-1]) | (np.diff(windows) > 1)))
    last = np.append(first[1:], len(windows)) - 1
    return places[first], hashes[places[first]], windows[first], windows[last]


def anchors_in_pieces(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same for a long text by itself, in pieces that overlap by less than a window.

    An anchor whose windows lie in two pieces comes twice, each time with its own windows.
    """
    if len(rows) > 2 or len(data) <= PIECE_BYTES:
        return anchors(data, rows)
    parts = []
    for at in range(0, len(data) - LENGTH + 1, PIECE_BYTES):
        piece = data[at:at + PIECE_BYTES + LENGTH - 1]
        places, hashes, first, last = anchors(piece, np.array([0, len(piece)]))
        parts.append((places + at, hashes, first + at, last + at))
    return tuple(map(np.concatenate, zip(*parts)))


def common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    size = min(len(a), len(b))
    if a[known:size] == b[known:size]:
        return size
    width = size - known
    differ = int.from_bytes(a[known:size], "big") ^ int.from_bytes(b[known:size], "big")
    return known + width - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Common prefix of each sorted suffix with the one before, and what follows it."""
    shared = [0, *[common(a, b, 0) for a, b in zip(suffixes, suffixes[1:])]][:len(suffixes)]
    return np.array(shared, np.int32), [suffix[size:] for suffix, size in zip(suffixes, shared)]


def merged(runs: list[tuple[np.ndarray, list[bytes]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """All suffixes of front-coded runs in order: common prefix with the one before, suffix, run, place in it.

    Every contender of the loser tree has its common prefix with the last winner. The longer one is
    smaller; only equal ones need a comparison, which starts behind the prefix.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    text, shared, place = [b""] * size, [0] * size, [-1] * size
    ended = [run >= len(runs) for run in range(size)]

    def advance(run: int) -> None:
        place[run] += 1
        if place[run] == len(runs[run][1]):
            ended[run] = True
        else:
            shared[run] = int(runs[run][0][place[run]])
            text[run] = text[run][:shared[run]] + runs[run][1][place[run]]

    def duel(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's common prefix is then that with the winner."""
        if ended[a] or ended[b]:
            return (b, a) if ended[a] else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        known = common(text[a], text[b], shared[a])
        winner, loser = (a, b) if text[a][known:known + 1] <= text[b][known:known + 1] else (b, a)
        shared[loser] = known
        return winner, loser

    for run in range(len(runs)):
        advance(run)
    losers, level = [0] * size, list(range(size))
    while len(level) > 1:
        pairs = [duel(a, b) for a, b in zip(level[::2], level[1::2])]
        for k, (_, loser) in enumerate(pairs):
            losers[len(pairs) + k] = loser
        level = [winner for winner, _ in pairs]
    winner = level[0]
    while not ended[winner]:
        yield shared[winner], text[winner], winner, place[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = duel(winner, losers[node])
            node //= 2


def shared_windows(shared: list[int], before: list[bytes]) -> list[tuple[int, int, int]]:
    """Which windows neighbours in sorted order have in common: the text, and the least and most bytes before the anchor.

    ``shared[k]`` is the common prefix of suffix ``k`` with the one before it, and ``before`` the bytes before each
    anchor, the nearest first. Suffixes are joined into groups from the longest common prefix down. Within a group, the
    one that shares most bytes before the anchor is next to a text in the order of these bytes, so each text
    that joins the larger side meets its two neighbours there and no others.
    """
    found = []
    order = sorted(range(len(before)), key=before.__getitem__)
    rank = [0] * len(order)
    for place, text in enumerate(order):
        rank[text] = place
    # A group is a run in the sorted order; its first and last suffix know it and each other.
    group, first, last = [[place] for place in rank], list(range(len(order))), list(range(len(order)))
    for k in sorted(range(1, len(shared)), key=shared.__getitem__, reverse=True):
        if shared[k] < PREFIX:
            break
        small, large = sorted((group[k - 1], group[k]), key=len)
        for place in small:
            at = bisect(large, place)
            for other in large[max(0, at - 1):at + 1]:
                one, two = order[place], order[other]
                most = common(before[one], before[two], 0)
                if most + shared[k] >= LENGTH:
                    found += [(one, LENGTH - shared[k], most), (two, LENGTH - shared[k], most)]
            large.insert(at, place)
        begin, end = first[k - 1], last[k]
        group[begin] = group[end] = large
        last[begin], first[end] = end, begin
    return found


def window_hashes(texts: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``counts`` windows of each text: the text, the window's place in it and its hash."""
    of = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = np.zeros(len(of), np.uint64)
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        own = texts[at:at + TEXTS_AT_ONCE]
        begins = np.cumsum([0, *map(len, own)])[:-1]
        a, b = np.searchsorted(of, [at, at + TEXTS_AT_ONCE])
        hashes[a:b] = range_hashes(np.frombuffer(b"".join(own), np.uint8), begins[of[a:b] - at] + nth[a:b], LENGTH)
    return of, nth, hashes


def bounded(table: DataFrame, size: int) -> DataFrame:
    """A table marked for broadcast if it has few enough bytes."""
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def with_known(source: DataFrame, known: DataFrame, size: int, keep_all: bool) -> DataFrame:
    """Documents with what is ``known`` of them, by ``id`` and ``mark``; with ``keep_all`` also all others.

    If ``known`` has too many bytes to broadcast, only the texts that it names are shuffled.
    """
    keys = ["id", "mark"]
    if size <= BROADCAST_BYTES:
        return source.join(F.broadcast(known), keys, "left" if keep_all else "inner")
    named = bounded(known.select(*keys), 32 * known.count())
    found = source.join(named, keys, "left_semi").join(known, keys)
    return found.unionByName(source.join(named, keys, "left_anti"), allowMissingColumns=True) if keep_all else found


def distinct_texts(members: DataFrame) -> DataFrame:
    """Each text at an anchor once: how many ``times`` it occurs, and the ``id``, ``mark`` and ``begin`` of one place."""
    return members.groupBy("anchor", "copy", "ahead", "more").agg(
        F.count("*").alias("times"), *[F.first(c).alias(c) for c in ("id", "mark", "begin")])


def in_buckets(texts: DataFrame, kinds: DataFrame) -> DataFrame:
    """Texts of anchors that have several, with the ``bucket`` that merges each, and whether an anchor's are ``split``."""
    total = kinds.agg(F.sum("kinds")).first()[0] or 0
    parts = F.ceil(F.col("kinds") / PART_SUFFIXES).cast("long")
    return texts.join(kinds, "anchor").select(
        *texts.columns, F.pmod(F.xxhash64("anchor", F.pmod("copy", parts)), F.lit(1 + total // BUCKET_SUFFIXES)).alias("bucket"),
        (parts > 1).alias("split"))


def repeated_ranges(windows: DataFrame, again: DataFrame) -> DataFrame:
    """First and last repeated window of each run in a text: ``anchor``, ``copy``, ``first``, ``last``.

    ``windows`` has such runs, and single windows with their hash ``window``, of which those in ``again`` count.
    """
    single = windows.where("window is not null")
    nth = F.row_number().over(Window.partitionBy("anchor", "copy").orderBy("first"))
    runs = (single.join(again, ["anchor", "window"]).select("anchor", "copy", "first", (F.col("first") - nth).alias("run"))
            .groupBy("anchor", "copy", "run").agg(F.min("first").alias("least"), F.max("first").alias("last")))
    return windows.where("window is null").select("anchor", "copy", "first", "last").unionByName(
        runs.select("anchor", "copy", F.col("least").alias("first"), "last"))


def unite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's ``spans`` with those joined that meet or overlap."""
    for batch in batches:
        lists = batch.column("spans")
        rows = np.repeat(np.arange(len(batch)), np.asarray(lists.value_lengths()))
        start, end = (np.asarray(lists.flatten().field(k)) for k in range(2))
        order = np.lexsort((start, rows))
        rows, start, end = rows[order], start[order], end[order]
        # Rows are set apart by more than any text is long, so that one running maximum serves all.
        shift = rows * (end.max(initial=0) + 2)
        reached = np.maximum.accumulate(end + shift)
        opens = np.append(True, start[1:] + shift[1:] > reached[:-1])[:len(rows)]
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(rows))[:len(first)] - 1
        spans = pa.StructArray.from_arrays([pa.array(start[first]), pa.array((reached - shift)[last])], ["start", "end"])
        bounds = np.searchsorted(rows[first], np.arange(len(batch) + 1))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"), pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), spans)], ["id", "mark", "spans"])


def repeated_spans(source: DataFrame) -> DataFrame:
    """Bytes that repeated windows cover: ``id``, ``mark``, and ``spans`` of start and end that do not meet.

    ``source`` has ``id``, ``text`` and ``mark``, a hash of the text.
    """
    spark = source.sparkSession
    folder = new_work_dir(spark, "repeats")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            data, rows = byte_column(batch.column("text"))
            places, hashes, first, last = anchors_in_pieces(data, rows)
            of = np.searchsorted(rows, places, "right") - 1
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(of)), "mark": batch.column("mark").take(pa.array(of)),
                "anchor": hashes.view(np.int64), "copy": range_hashes(data, first, last - first + LENGTH).view(np.int64),
                "begin": first - rows[of], "ahead": (places - first).astype(np.int16), "more": (last - first).astype(np.int16)})

    found = stored(source.mapInArrow(
        sample, "id long, mark long, anchor long, copy long, begin long, ahead short, more short"), "anchors")
    # Counts are stored before they are joined: only then can Spark split a join's crowded partitions.
    twice = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "twice")
    members = stored(found.join(twice, "anchor"), "members")
    texts = stored(distinct_texts(members), "texts")
    kinds = stored(texts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "kinds")
    chosen = stored(in_buckets(texts, kinds).groupBy("id", "mark").agg(F.collect_list(F.struct(
        "bucket", "split", "anchor", "copy", "times", "begin", "ahead", "more")).alias("own")), "chosen")

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in text_slices(batches, "text", 4 << 20):
            keys = zip(batch.column("id").to_pylist(), batch.column("mark").to_pylist())
            new = [row for row, key in enumerate(keys) if not (key in sent or sent.add(key))]  # repeated rows once
            batch = batch.take(pa.array(new, pa.int64()))
            data, rows = byte_column(batch.column("text"))
            sizes, own = np.asarray(batch.column("own").value_lengths()), batch.column("own").flatten()
            bucket, split, anchor, copy, times, begin, ahead, more = (np.asarray(own.field(k)) for k in range(8))
            first, whole = np.repeat(rows[:-1], sizes) + begin, data.tobytes()
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(part):
                    suffixes = sorted((whole[a + p:a + b + LENGTH], whole[a:a + p][::-1], k) for k, a, p, b in zip(
                        part.tolist(), first[part].tolist(), ahead[part].tolist(), more[part].tolist()))
                    part = np.array([k for *_, k in suffixes])
                    yield pa.record_batch({"bucket": pa.array(bucket[part[:1]]), "run": [pickle.dumps((
                        *front_coded([suffix for suffix, *_ in suffixes]), [before for _, before, _ in suffixes],
                        *(values[part] for values in (ahead, more, anchor, copy, times, split))))]})

    def merge(table: pa.Table) -> pa.Table:
        runs = [pickle.loads(run.as_py()) for run in table["run"]]
        starts = np.cumsum([0, *[len(run[2]) for run in runs]]).tolist()
        ahead, more, anchor, copy, times, split = (np.concatenate([run[k] for run in runs]) for k in range(3, 9))
        suffixes, before, shared, origins, known, least = [], [], [], [], set(), LENGTH
        for prefix, suffix, run, place in merged([run[:2] for run in runs]):
            origin = starts[run] + place
            least = min(least, prefix)
            if least < PREFIX:
                known.clear()
            text = copy[origin], ahead[origin], more[origin]
            if text not in known:  # a repeated row may come from several tasks
                known.add(text)
                suffixes.append(suffix)
                before.append(runs[run][2][place])
                shared.append(least)
                origins.append(origin)
                least = LENGTH
        origins = np.array(origins)
        # In windows that begin ``ahead - p`` bytes into a text, p bytes lie before the anchor.
        of, fewest, most = np.array(shared_windows(shared, before), np.int64).reshape(-1, 3).T
        of, fewest, most = (values[(times[origins[of]] == 1) & ~split[origins[of]]] for values in (of, fewest, most))
        rows = origins[of]
        # Texts of an anchor that is split among buckets: each window with its hash.
        apart = np.flatnonzero(split[origins])
        single, nth, hashes = window_hashes([before[k][::-1] + suffixes[k] for k in apart], more[origins[apart]].astype(np.int64) + 1)
        single = origins[apart][single]
        windows = pa.array(np.append(np.zeros(len(rows), np.int64), hashes.view(np.int64)),
                           mask=np.arange(len(rows) + len(single)) < len(rows))
        return pa.table({"anchor": anchor[np.append(rows, single)], "copy": copy[np.append(rows, single)],
                         "first": np.append(ahead[rows] - most, nth), "last": np.append(ahead[rows] - fewest, nth),
                         "window": windows, "times": times[np.append(rows, single)]})

    suffixes = with_known(source, chosen, 48 * (kinds.agg(F.sum("kinds")).first()[0] or 0), False).mapInArrow(
        send, "bucket long, run binary")
    windows = stored(suffixes.groupBy("bucket").applyInArrow(
        merge, "anchor long, copy long, first long, last long, window long, times long"), "windows")
    again = stored(windows.where("window is not null").groupBy("anchor", "window").agg(F.sum("times").alias("n"))
                   .where("n > 1").select("anchor", "window"), "again")
    copies = texts.where("times > 1").select("anchor", "copy", F.lit(0).cast("long").alias("first"), F.col("more").cast("long").alias("last"))
    ranges = stored(repeated_ranges(windows, again).unionByName(copies), "ranges")
    spans = members.join(bounded(ranges, 32 * ranges.count()), ["anchor", "copy"]).select(
        "id", "mark", F.struct((F.col("begin") + F.col("first")).alias("start"),
                               (F.col("begin") + F.col("last") + LENGTH).alias("end")).alias("span"))
    return spans.groupBy("id", "mark").agg(F.collect_set("span").alias("spans")).mapInArrow(
        unite, "id long, mark long, spans array<struct<start: bigint, end: bigint>>")


def with_spans(docs: DataFrame, id_column: str, text_column: str, *others: Column) -> DataFrame:
    """``id``, ``text``, the given other columns, and ``spans`` of repeated passages or null."""
    spark = docs.sparkSession
    source = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-1).cast("long")).alias("id"),
                         F.coalesce(F.col(text_column), F.lit("")).alias("text"), *others)
    source = source.withColumn("mark", F.xxhash64("text"))
    folder = f"{new_work_dir(spark, 'repeats')}/spans"
    repeated_spans(source.select("id", "mark", "text")).write.parquet(folder)
    spans = spark.read.parquet(folder)
    size = spans.agg(F.sum(F.size("spans") * 16 + 32)).first()[0] or 0
    return with_known(source, spans, size, True).drop("mark")


def cut(text: str, spans: list[dict] | None) -> tuple[bytes, int, int, int]:
    """What is left of a text, its bytes, the bytes removed and how many runs these were."""
    data, kept, at, count = text.encode(), [], 0, 0
    for start, end in sorted((span["start"], span["end"]) for span in spans or []):
        if start > at or not count:
            kept.append(data[at:start])
            count += 1
        at = max(at, end)
    left = b"".join([*kept, data[at:]])
    return left, len(data), len(data) - len(left), count


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with what is left of its text: ``doc_id``, ``kept`` (bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    Every byte goes that any repeated passage covers, wherever its other copy is, also in the same document.
    Passages are judged on the given texts and never reach over the end of one. Null and empty texts have no
    bytes. Repeated rows are copies of each other. A null id becomes -1. An empty table gives no rows. Other
    columns are left out.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            kept, *numbers = zip(*map(cut, batch.column("text").to_pylist(), batch.column("spans").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), *map(pa.array, numbers)],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_spans(docs, id_column, text_column).select("id", "text", "spans").mapInArrow(
        work, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def cut_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut from their texts.

    A character of which only some bytes are left goes as well. A null text becomes empty.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [cut(*pair)[0].decode(errors="ignore")
                     for pair in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            yield pa.record_batch({"rest": batch.column("rest"), "text": pa.array(texts, pa.string())})

    others = [c for c in docs.columns if c != text_column]
    rest = F.struct(*[F.col(f"`{c}`") for c in others])
    found = with_spans(docs, id_column, text_column, rest.alias("rest")).select("rest", "text", "spans")
    schema = T.StructType([found.schema["rest"], T.StructField("text", T.StringType())])
    return found.mapInArrow(work, schema).select(
        *[F.col("text").alias(c) if c == text_column else F.col(f"rest.`{c}`") for c in docs.columns])


def run_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated passages; the rest of each text as a digest."""
    left = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
