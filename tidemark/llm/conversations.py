"""Cheapest repair of conversations whose turns are out of order, empty, repeated or cut off.

A sound conversation is empty or alternates between user and assistant, from a user's turn to an assistant's, after at
most one system turn. Each turn is one symbol: its role and its fault. Keeping, changing, deleting or inserting turns
moves a conversation between four states, so every symbol is a matrix of the cheapest edits from state to state, and a
run of symbols is the product of its matrices, with costs added and the least sum kept.

Equal runs recur in many conversations. Distinct runs are compressed by Re-Pair: the commonest neighbours become a rule,
again and again. Each rule's matrix is the product of its two parts' matrices and serves all conversations. A long
conversation is cut into blocks, which are solved like any other run and joined in order.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

#: Turns of a conversation that are solved together.
BLOCK = 1024

#: States by what a conversation ends with: 0 nothing, 1 a system turn, 2 a user's, 3 an assistant's.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}

#: White space that does not count as text.
BLANKS = " \t\n\x0b\f\r"

#: Costs of the edits, and of a turn that stays although it was cut off.
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5


class Audit:
    """The initials of a series of edits as a rope: joining two keeps both and copies nothing."""

    __slots__ = ("left", "right", "text")

    def __init__(self, text: str | None = None, left: Audit | None = None, right: Audit | None = None):
        self.text, self.left, self.right = text, left, right

    def spell(self) -> str:
        if self.text is None:
            parts, waiting = [], [self]
            while waiting:
                rope = waiting.pop()
                if rope.text is None:
                    waiting += [rope.right, rope.left]
                else:
                    parts.append(rope.text)
            self.text = "".join(parts)
        return self.text


#: For each pair of states that edits can join, the least cost and the audit of these edits.
Matrix = dict[tuple[int, int], tuple[int, Audit]]


def least(one: tuple[int, Audit] | None, other: tuple[int, Audit]) -> tuple[int, Audit]:
    """The cheaper of two series of edits, at one cost that of the lesser audit.

    At one cost, neither audit of the same turns begins with the other, since insertions cost more than nothing. So the
    lesser stays the lesser whatever follows.
    """
    if one is None or other[0] < one[0] or other[0] == one[0] and other[1].spell() < one[1].spell():
        return other
    return one


def product(first: Matrix, second: Matrix) -> Matrix:
    found: Matrix = {}
    for (start, middle), (cost, audit) in first.items():
        for end in range(4):
            if (middle, end) in second:
                more, rest = second[middle, end]
                found[start, end] = least(found.get((start, end)), (cost + more, Audit(None, audit, rest)))
    return found


STAY: Matrix = {(state, state): (0, Audit("")) for state in range(4)}
INSERTED: Matrix = STAY | {
    (start, end): (INSERT * turns, Audit("I" * turns))
    for start, end, turns in ((0, 2, 1), (0, 3, 2), (1, 2, 1), (1, 3, 2), (2, 3, 1), (3, 2, 1))}


def turn_matrix(symbol: str) -> Matrix:
    """Edits of one turn, after any insertions. Symbols are ``-`` for a turn that must go, else the role's initial or
    ``o`` for another role, in upper case if the text was cut off."""
    edits: Matrix = {(state, state): (DELETE, Audit("D")) for state in range(4)}
    if symbol != "-":
        extra = CUT_OFF if symbol.isupper() else 0
        for (state, role), end in NEXT.items():
            if role == symbol.lower():
                edits[state, end] = least(edits.get((state, end)), (extra, Audit("K")))
            elif role != "s":
                edits[state, end] = least(edits.get((state, end)), (extra + RENAME, Audit("R")))
    return product(INSERTED, edits)


def pair_rules(runs: np.ndarray, symbols: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Re-Pair over runs of symbol numbers, each followed by -1: the rules, and the runs written with them.

    Rule k is symbol number ``symbols + k``. Each step replaces the commonest pairs of neighbours that share no symbol,
    until no pair occurs twice.
    """
    rules: list[tuple[int, int]] = []
    while len(runs) > 1:
        base = symbols + len(rules)
        joined = runs[:-1] * base + runs[1:]
        joined[(runs[:-1] < 0) | (runs[1:] < 0)] = -1
        pairs, counts = np.unique(joined, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        taken, chosen = set(), []
        for pair, count in zip(pairs[order].tolist(), counts[order].tolist()):
            if count < 2:
                break
            ends = {pair // base, pair % base}
            if pair >= 0 and not ends & taken:
                taken |= ends
                chosen.append(pair)
        new = np.full(len(joined), -1)
        for pair in chosen:
            at = np.flatnonzero(joined == pair)
            if pair // base == pair % base:  # in a run of one symbol, every second place
                begins = np.concatenate([[True], np.diff(at) > 1])
                first = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if len(at) > 1:
                new[at] = symbols + len(rules)
                rules.append((pair // base, pair % base))
        at = np.flatnonzero(new >= 0)
        if not len(at):
            break
        runs[at] = new[at]
        runs = np.delete(runs, at + 1)
    return rules, runs


def run_matrices(runs: list[str]) -> Iterator[Matrix]:
    """The matrix of each run of symbols."""
    letters = sorted(set("".join(runs)))
    matrices = [turn_matrix(letter) for letter in letters]
    number = {letter: k for k, letter in enumerate(letters)} | {"\n": -1}
    rules, short = pair_rules(np.array([number[letter] for run in runs for letter in run + "\n"], np.int64), len(letters))
    for first, second in rules:
        matrices.append(product(matrices[first], matrices[second]))
    matrix = STAY
    for symbol in short.tolist():
        if symbol >= 0:
            matrix = product(matrix, matrices[symbol]) if matrix is not STAY else matrices[symbol]
        else:
            yield matrix
            matrix = STAY


def solved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct runs with their matrices as lists: start, end, cost and audit of each entry."""
    for batch in batches:
        runs = batch.column("symbols").to_pylist()
        edits = [[{"start": start, "end": end, "cost": cost, "audit": audit.spell()}
                  for (start, end), (cost, audit) in matrix.items()] for matrix in run_matrices(runs)]
        yield pa.record_batch({"symbols": batch.column("symbols"), "edits": pa.array(edits, pa.list_(_EDIT))})


_EDIT = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
_EDITS = "edits array<struct<start: int, end: int, cost: bigint, audit: string>>"
_REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
             "audit string, repaired_sha256 string")


class Conversation:
    """One conversation while its blocks, then its turns, pass by in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = [0, 0, 0]
        self.ways = {0: (0, "")}
        self.common: list[str] = []
        self.audit: str | None = None
        self.cost = self.at = self.state = self.turns = self.illegal = 0
        self.first_turn = self.turn = self.role = None
        self.digest, self.separator = sha256(), b""

    def add_block(self, edits: list[dict], faults: Iterable[int]) -> None:
        """Go on by one block. What all ways begin with is set aside, so the rest stays short."""
        ways = {}
        for edit in edits:
            if edit["start"] in self.ways:
                cost, audit = self.ways[edit["start"]]
                way = cost + edit["cost"], audit + edit["audit"]
                ways[edit["end"]] = min(way, ways.get(edit["end"], way))
        same = os.path.commonprefix([audit for _, audit in ways.values()])
        self.common.append(same)
        self.ways = {state: (cost, audit[len(same):]) for state, (cost, audit) in ways.items()}
        self.faults = [a + b for a, b in zip(self.faults, faults)]

    def settle(self) -> None:
        """Choose among the ways that end soundly, once all blocks are known."""
        if self.audit is None:
            self.cost, rest = min((self.ways[start][0] + cost, self.ways[start][1] + more.spell())
                                  for (start, end), (cost, more) in INSERTED.items() if start in self.ways and end in (0, 3))
            self.audit = "".join([*self.common, rest])

    def write(self, role: str, text: str) -> None:
        self.state = {"s": 1, "u": 2, "a": 3}[role[0]]
        self.digest.update(self.separator + f"{role}:{text}".encode())
        self.separator = b"\n"

    def insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self.write("assistant" if self.state == 2 else "user", "")
            self.at += 1

    def add_turn(self, turn: int | None, role: str, text: str) -> None:
        self.settle()
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.write(role, text)
        elif edit == "R":
            self.write("assistant" if self.state == 2 else "user", text)
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role[:1]
        if turn is not None and turn != self.turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turn = turn
            self.turns += 1

    def result(self) -> tuple:
        self.settle()
        self.insert()
        gaps = self.turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults, self.illegal, self.cost, self.audit, self.digest.hexdigest()


def followed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of conversations whose blocks and turns come in order; only one is held at a time."""
    names = [field.split()[0] for field in _REPAIRED.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    current = None
    for batch in batches:
        done = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            conv_id, kind, _, turn, role, _, text, edits, *faults = row
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.result())
                current = Conversation(conv_id)
            if kind == 1:
                current.add_block(edits, faults)
            elif kind == 2:
                current.add_turn(turn, role, text)
        columns = zip(*done) if done else [[]] * len(names)
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)
    if current is not None:
        yield pa.record_batch([pa.array([value], kind) for value, kind in zip(current.result(), kinds)], names)


def repair(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Judge and repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    One row per conversation: ``gaps`` (turn numbers missing between the first and the last), its ``blank``,
    ``duplicate`` (role and text seen before) and ``truncated`` turns (not closed by ``.``, ``!`` or ``?``), each turn
    counted by its first fault; ``illegal`` neighbours; the least ``cost`` of a repair, its ``audit`` (K keep, R change
    the role, D delete, I insert; the least in ASCII order at one cost) and the digest of the repaired conversation.

    Turns without a number come first; turns with one number follow in the order of role and text digest, repeated rows
    side by side. A null role or text is empty. Rows with a null ``conv_id`` are one conversation. ``known`` names
    conversations to report even if they have no turns: with zeros and an empty audit. An empty table gives no rows
    but these. Other columns are left out, whatever their names.

    The digest needs each conversation's texts in one stream, so one task reads them in order, a row at a time.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "conversations")
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit("")).alias("role"), F.md5(text).alias("digest"), text.alias("text"))
    filled = F.rtrim("text", F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    (rows.select("conv_id", "turn", "role", "digest", (filled == "").alias("blank"),
                 (~F.right(filled, F.lit(1)).isin(*".!?")).alias("open"))
     .orderBy("conv_id", "turn", "role", "digest").withColumn("place", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/turns"))
    stored = spark.read.parquet(f"{folder}/turns")
    first = stored.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("open"), "truncated")
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter))
              .otherwise(letter))
    in_order = F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol"))))
    (stored.join(first, "place", "left").withColumn("fault", fault)
     .groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block"))
     .agg(F.array_join(in_order["symbol"], "").alias("symbols"),
          *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))
     .write.parquet(f"{folder}/blocks"))
    blocks = spark.read.parquet(f"{folder}/blocks")
    blocks.select("symbols").distinct().mapInArrow(solved, f"symbols string, {_EDITS}").write.parquet(f"{folder}/edits")
    steps = blocks.join(spark.read.parquet(f"{folder}/edits"), "symbols").select(
        "conv_id", F.lit(1).alias("kind"), "block", "edits", "blank", "duplicate", "truncated")
    merged = rows.withColumn("kind", F.lit(2)).unionByName(steps, allowMissingColumns=True)
    if known is not None:
        ids = known.select(F.col("conv_id").cast("long")).distinct()
        merged = merged.unionByName(ids.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    order = ["conv_id", "kind", "block", "turn", "role", "digest"]
    return (merged.select(*order, "text", "edits", "blank", "duplicate", "truncated")
            .repartition("conv_id").sortWithinPartitions(*order).mapInArrow(followed, _REPAIRED))
