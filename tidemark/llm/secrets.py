"""Credentials in texts, told apart by how many owners have them.

A value found in the text of many unrelated owners is an example that people copy from documentation. One
that only a few owners have may still open a door, and is then also found where it stands by itself. All work is
done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kinds of credentials that can be told by their form: the pattern, the group that holds the value and the value's
#: least length.
KINDS = {
    "assign": (_ASSIGN, 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

#: Words with a letter and a digit outside the kinds above. One counts only if its value is a live credential elsewhere.
BARE = (_ASSIGN + r"|AKIA[A-Z0-9]+|[0-9a-f]{32,}|(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])"
        r"([A-Za-z0-9+/_.=-]{7,}[A-Za-z0-9+/_=-])", 2, 8)

_NAMES = [*KINDS, "bare"]
_BARE = len(KINDS)

#: From so many owners on, a value is an example and not a live credential.
EXAMPLE_OWNERS = 5

#: Documents with live credentials are broadcast to the texts up to this many; above it, both are shuffled.
BROADCAST_ROWS = 200_000

#: Values that one scan of an array takes; longer arrays are scanned in blocks, so that work grows with their length.
SCAN_BLOCK = 256

_SPAN = "array<struct<start:bigint,kind:int,end:bigint,first_byte:bigint,end_byte:bigint,value:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, even where functions of arrays take it for every element."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """All values before each place combined, from 0 on, and at last all values: one element more than ``values``."""
    def scan(block: Column) -> Column:
        return F.aggregate(block, F.array(F.lit(0).cast("long")),
                           lambda seen, value: F.concat(seen, F.array(combine(F.element_at(seen, -1), value))))

    def joined(blocks: Column) -> Column:
        return bound(scan(F.transform(blocks, lambda block: F.element_at(block, -1))), lambda before: F.concat(
            F.flatten(F.transform(blocks, lambda block, i: F.transform(
                F.slice(block, 1, F.size(block) - 1), lambda value: combine(before[i], value)))),
            F.slice(before, -1, 1)))

    return bound(values, lambda all_values: bound(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_values) / SCAN_BLOCK).cast("int")),
        lambda i: scan(F.slice(all_values, i * SCAN_BLOCK + 1, SCAN_BLOCK))), joined))


def spans_of(text: Column, kind: int) -> Column:
    """Where a kind occurs: leftmost matches that do not overlap, in code points and bytes, with a digest of each value."""
    pattern, group, least = [*KINDS.values(), BARE][kind]
    steps = F.filter(F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")), lambda item: item["match"].isNotNull())

    def ends(items: Column, size: Callable[[Column], Column]) -> Column:
        return running(F.transform(items, lambda item: (size(item["gap"]) + size(item["match"])).cast("long")), add)

    def located(items: Column, at: Column, byte: Column) -> Column:
        return F.transform(items, lambda item, i: F.struct(
            (at[i + 1] - F.length(item["match"])).alias("start"), F.lit(kind).alias("kind"), at[i + 1].alias("end"),
            (byte[i + 1] - F.octet_length(item["match"])).alias("first_byte"), byte[i + 1].alias("end_byte"),
            F.when(F.length(item["value"]) >= least, F.sha2(F.rtrim(item["value"], F.lit(".")), 256)).alias("value")))

    found = bound(steps, lambda items: bound(ends(items, F.length), lambda at: bound(
        ends(items, F.octet_length), lambda byte: located(items, at, byte))))
    return F.when(text.rlike(pattern), F.filter(found, lambda span: span["value"].isNotNull()).cast(_SPAN)).otherwise(
        F.array().cast(_SPAN))


def all_spans(text: Column) -> Column:
    """Spans of all kinds by start, then by kind; a null text has none."""
    return F.array_sort(F.concat(*[spans_of(F.coalesce(text, F.lit("")), kind) for kind in range(len(_NAMES))]))


def copied_values(candidates: DataFrame) -> DataFrame:
    """How many owners and repositories have each value: ``value``, ``owners``, ``repositories``.

    ``candidates`` has ``value``, ``owner`` and ``repository``. Repeats are removed before anything is
    grouped by value alone, so a value that is everywhere costs one row per repository.
    """
    by_repository = candidates.groupBy("value", "owner", "repository").agg(F.lit(1).alias("n"))
    by_owner = by_repository.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def judged(spanned: DataFrame, folder: str) -> DataFrame:
    """Each row's spans with their owners: ``row`` and ``spans``, only for rows that keep any.

    ``spanned`` has ``row``, ``owner``, ``repository`` and ``spans``. A null owner or repository counts as one.
    A bare word stays only if its value is a live credential in some text. Counts are stored in ``folder`` first, so
    that Spark can split the rows of a value that is in very many texts.
    """
    single = spanned.select("row", "owner", "repository", F.explode("spans").alias("span")).withColumn(
        "value", F.col("span.value"))
    known = single.where(F.col("span.kind") < _BARE).select("value").distinct()
    known.write.parquet(f"{folder}/known")
    known = spanned.sparkSession.read.parquet(f"{folder}/known")
    copied_values(single.join(known, "value", "left_semi")).write.parquet(f"{folder}/owners")
    owners = spanned.sparkSession.read.parquet(f"{folder}/owners")
    spread = single.join(owners, "value").where((F.col("span.kind") < _BARE) | (F.col("owners") < EXAMPLE_OWNERS))
    return spread.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "span.start", "span.kind", "span.end", "span.first_byte", "span.end_byte", "owners", "repositories"))).alias("spans"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source",
                 repository_columns: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """One row per document with its credentials: ``doc_id``, ``mark`` (a hash of the text) and ``spans``.

    A span has ``start`` and ``end`` (code points, end exclusive), the same in bytes (``first_byte``, ``end_byte``),
    ``kind`` (its place in ``KINDS``, or after them for a live value that stands without its prefix), and the
    numbers of ``owners`` and ``repositories`` that have its value anywhere. Full stops after a value are no part of
    it. Null and empty texts have no spans; very long ones are searched whole. Repeated rows stay, and count as one
    owner. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "secrets")
    docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"),
                F.xxhash64(text_column).alias("mark"),
                F.col(owner_column).cast("string").alias("owner"),
                F.to_json(F.array(*[F.col(c).cast("string") for c in repository_columns])).alias("repository"),
                all_spans(F.col(text_column)).alias("spans")).write.parquet(f"{folder}/spans")
    spanned = spark.read.parquet(f"{folder}/spans")
    found = judged(spanned.where(F.size("spans") > 0), folder)
    none = F.array().cast(found.schema["spans"].dataType)
    some = spanned.where(F.size("spans") > 0).select("row", "doc_id", "mark").join(found, "row", "left")
    return some.select("doc_id", "mark", F.coalesce("spans", none).alias("spans")).unionByName(
        spanned.where(F.size("spans") == 0).select("doc_id", "mark", none.alias("spans")))


def live(span: Column) -> Column:
    """Whether few enough owners have a span's value for it to be a real credential."""
    return span["owners"] < EXAMPLE_OWNERS


def redacted(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with a mask in place of each live span; spans that overlap share one mask."""
    def masked(data: Column, hidden: Column, covered: Column) -> Column:
        parts = F.transform(hidden, lambda span, i: F.when(span["first_byte"] >= covered[i], F.concat(
            cut(data, covered[i], span["first_byte"]), F.lit(mask))).otherwise(""))
        return F.concat(F.array_join(parts, ""), cut(data, F.element_at(covered, -1), F.octet_length(data)))

    def cut(data: Column, begin: Column, end: Column) -> Column:
        return F.substring(data, (begin + 1).cast("int"), (end - begin).cast("int")).cast("string")

    return bound(text.cast("binary"), lambda data: bound(F.filter(spans, live), lambda hidden: bound(
        running(F.transform(hidden, lambda span: span["end_byte"]), F.greatest),
        lambda covered: masked(data, hidden, covered))))


def without_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **columns) -> DataFrame:
    """All rows and columns of ``docs`` with a mask in place of live credentials; examples stay."""
    spark = docs.sparkSession
    folder = f"{new_work_dir(spark, 'secrets')}/live"
    found = find_secrets(docs, id_column, text_column, **columns).where(F.exists("spans", live))
    found.dropDuplicates(["doc_id", "mark"]).write.parquet(folder)
    found = spark.read.parquet(folder)
    found = F.broadcast(found) if found.count() <= BROADCAST_ROWS else found
    same = docs[id_column].cast("long").eqNullSafe(found["doc_id"]) & (F.xxhash64(docs[text_column]) == found["mark"])
    text = F.when(found["spans"].isNull(), docs[text_column]).otherwise(redacted(docs[text_column], found["spans"]))
    return docs.join(found, same, "left").select(*[text.alias(c) if c == text_column else docs[c] for c in docs.columns])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    kinds = F.array(*map(F.lit, _NAMES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents; a source is an owner and its texts in one language a repository."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    kinds = [of_kind(kind).alias(f"n_{name}") for kind, name in enumerate(_NAMES)]
    formed = F.filter("spans", lambda s: s["kind"] < _BARE)
    return found.select("doc_id", *kinds[:_BARE], F.sha2(listed(formed), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count(live).alias("n_live"),
                        count(lambda s: ~live(s)).alias("n_examples"), *kinds[_BARE:])
