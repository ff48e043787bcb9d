"""Repair of conversations whose turns break the role grammar.

A well-formed conversation is empty or has at most one system turn followed by
pairs of a user and an assistant turn. Broken ones get the cheapest edits that
make them so: keep a turn, give it another role, delete it, or insert an empty
turn. Blank and repeated turns have to go; a turn cut off before its end costs
extra to keep.

The parser is a generalised LR parser: every edit that the grammar allows is
followed at once, on a graph of stacks. Stacks with the same top accept the same
rest of the conversation, so they merge and only the cheapest stays, with the
alphabetically first list of edits among equals.

**Long conversations.** Turns are sorted into ranges of (conversation, turn), so
that one conversation may span many tasks. Each task parses its piece from every
stack top it could start with; a later step strings these few results together.
No task holds more than one batch of turns and the edits of one conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import pairwise
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from glyco.llm.text import map_rows
from glyco.session import materialize

#: What it costs to give a turn another role, delete it, insert an empty one, or keep a cut-off one.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: The grammar's table: stack top -> role initial -> next top. A finished pair of
#: turns is reduced at once, so "pairs" stands for any number of them.
SHIFT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "pairs"},
         "pairs": {"u": "user"}}
ACCEPTS = ("start", "pairs")
#: Role initials that may follow each other.
LEGAL = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}


def _after_inserts(top: str) -> list[tuple[str, str]]:
    """(edits, top) reachable by inserting turns; going round again only costs more."""
    found = [("", top)]
    for _ in range(2):
        edits, last = found[-1]
        found += [(edits + "I", to) for role, to in SHIFT[last].items() if role in ROLES]
    return found


INSERTS = {top: _after_inserts(top) for top in SHIFT}


def _steps(top: str, role: str, must_go: bool, cut_off: bool) -> Iterator[tuple[str, int, str]]:
    """(edits, cost, next top) of every way to deal with one turn."""
    for edits, at in INSERTS[top]:
        cost = INSERT * len(edits)
        yield edits + "D", cost + DELETE, at
        if not must_go:
            kept = cost + CUT_OFF * cut_off
            if role in SHIFT[at]:
                yield edits + "K", kept, SHIFT[at][role]
            for other in SHIFT[at].keys() & ROLES.keys() - {role}:
                yield edits + "R", kept + REROLE, SHIFT[at][other]


class StackGraph:
    """Parses of one piece of a conversation that began with one stack top.

    Each top holds its cheapest parse as (cost, rank, node). A node links to the
    one before it, so parses share their common part. The edits of one turn never
    begin those of another, so two parses compare as the ranks before their last
    turn do, and then as its edits do; whole lists of edits are never compared.
    """

    STEPS = {(top, role, gone, cut): tuple(_steps(top, role, gone, cut))
             for top in SHIFT for role in "sua?" for gone in (False, True) for cut in (False, True)}

    def __init__(self, top: str) -> None:
        self.tops: dict[str, tuple[int, int, tuple | None]] = {top: (0, 0, None)}

    def read(self, role: str, must_go: bool, cut_off: bool) -> None:
        role = role if role in ("s", "u", "a") else "?"
        best: dict[str, tuple] = {}
        for top, (cost, rank, node) in self.tops.items():
            for edits, more, to in self.STEPS[top, role, must_go, cut_off]:
                one = (cost + more, rank, edits, node)
                if to not in best or one[:3] < best[to][:3]:
                    best[to] = one
        order = {x: i for i, x in enumerate(sorted({(rank, edits) for _, rank, edits, _ in best.values()}))}
        self.tops = {top: (cost, order[rank, edits], (node, edits))
                     for top, (cost, rank, edits, node) in best.items()}

    def results(self) -> list[tuple[str, int, str]]:
        """(top, cost, edits) of each parse."""
        found = []
        for top, (cost, _, node) in self.tops.items():
            edits = []
            while node:
                node, last = node
                edits.append(last)
            found.append((top, cost, "".join(reversed(edits))))
        return found


def _finish(paths: dict[str, tuple[int, str]]) -> tuple[int, str, str]:
    """(cost, edits, top) of the cheapest complete parse, with turns inserted at the end where they are missing."""
    return min((cost + INSERT * len(more), edits + more, top) for top, (cost, edits) in paths.items()
               for more, at in INSERTS[top] if at in ACCEPTS)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their faults, in order, written once.

    Adds ``place`` (ascending in the order of conversation, turn, role and text),
    ``piece`` (the range of the sort that holds the turn) and ``fault``: blank,
    duplicate, truncated or null, whichever comes first.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank") \
        .when(F.row_number().over(copies) > 1, "duplicate") \
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    spark = turns.sparkSession
    marked = materialize(turns.withColumn("fault", fault), spark, "marked_turns")
    return materialize(
        marked.repartitionByRange("conv_id", "turn", "role", "text")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumns({"place": F.monotonically_increasing_id(), "piece": F.spark_partition_id().cast("long")}),
        spark, "ordered_turns")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple | None]:
    """All rows in turn, and None after each batch."""
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])
        yield None


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _spark_schema(types: dict[str, pa.DataType]) -> StructType:
    return from_arrow_schema(pa.schema(list(types.items())))


COUNTS = ("blank", "duplicate", "truncated")
PIECES = {"piece": pa.int64(), "first_place": pa.int64(), "from_tops": pa.list_(pa.string()),
          "to_tops": pa.list_(pa.string()), "costs": pa.list_(pa.int64()), "edits": pa.list_(pa.string()),
          "first_role": pa.string(), "last_role": pa.string(), "first_turn": pa.int64(), "last_turn": pa.int64(),
          "turns": pa.int64(), "illegal": pa.int64(), **dict.fromkeys(COUNTS, pa.int64())}


class _Piece:
    """The turns of one conversation within one range of the sort, read one by one."""

    def __init__(self, conv: object, piece: int, place: int, role: str, begins: Iterable[str]) -> None:
        self.conv, self.piece, self.first_place, self.first_role = conv, piece, place, role
        self.graphs = {top: StackGraph(top) for top in begins}
        self.last_role = self.first_turn = self.last_turn = None
        self.turns = self.illegal = self.blank = self.duplicate = self.truncated = 0

    def read(self, turn: int | None, role: str, fault: str | None) -> None:
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        self.illegal += self.last_role is not None and self.last_role + role not in LEGAL
        self.last_role = role
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        for graph in self.graphs.values():
            graph.read(role, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        self.from_tops, self.to_tops, self.costs, self.edits = map(list, zip(
            *[(top, *result) for top, graph in self.graphs.items() for result in graph.results()]))
        return self.conv, *[getattr(self, name) for name in PIECES]


def _parse_pieces(types: dict[str, pa.DataType]) -> Callable:
    """Turns sorted by place to one row per piece."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for row in _rows(batches):
            if row is None:
                yield _batch(done, types)
                done = []
                continue
            conv, turn, role, fault, place, piece = row
            if now is None or (conv, piece) != (now.conv, now.piece):
                if now:
                    done.append(now.row())
                # Only the first conversation of a range can have begun in an earlier one.
                inside = now and piece == now.piece
                now = _Piece(conv, piece, place, role[:1], ("start",) if inside else SHIFT)
            now.read(turn, role[:1], fault)
        if now:
            yield _batch([now.row()], types)

    return each


REPAIRS = {"gaps": pa.int64(), **dict.fromkeys(COUNTS, pa.int64()), "illegal": pa.int64(), "cost": pa.int64(),
           "pieces": pa.list_(pa.int64()), "places": pa.list_(pa.int64()), "tops": pa.list_(pa.string()),
           "edits": pa.list_(pa.string())}


def _joined(conv: object, pieces: list[SimpleNamespace]) -> tuple:
    """The repair of one conversation from its pieces in order."""
    paths, made = {"start": (0, "")}, {"start": ()}  # to each top: the cheapest parse, and its pieces as a chain
    for p in pieces:
        best, how = {}, {}
        for begin, top, cost, edits in zip(p.from_tops, p.to_tops, p.costs, p.edits):
            if begin in paths:
                one = (paths[begin][0] + cost, paths[begin][1] + edits)
                if top not in best or one < best[top]:
                    best[top], how[top] = one, (made[begin], begin, edits)
        paths, made = best, how
    cost, audit, top = _finish(paths)
    chain, link = [], made[top]
    while link:
        link, begin, edits = link
        chain.append((begin, edits))
    tops, edits = map(list, zip(*reversed(chain)))
    edits[-1] += audit[sum(map(len, edits)):]

    numbered = [p for p in pieces if p.first_turn is not None]
    distinct = sum(p.turns for p in numbered) - sum(a.last_turn == b.first_turn for a, b in pairwise(numbered))
    gaps = numbered[-1].last_turn - numbered[0].first_turn + 1 - distinct if numbered else 0
    illegal = sum(p.illegal for p in pieces) + sum(a.last_role + b.first_role not in LEGAL for a, b in pairwise(pieces))
    return (conv, gaps, *[sum(getattr(p, c) for p in pieces) for c in COUNTS], illegal, cost,
            [p.piece for p in pieces], [p.first_place for p in pieces], tops, edits)


def _join_pieces(types: dict[str, pa.DataType]) -> Callable:
    """Pieces sorted by conversation and place to one row per conversation."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, pieces, done = None, [], []
        for row in _rows(batches):
            if row is None:
                yield _batch(done, types)
                done = []
                continue
            if pieces and row[0] != conv:
                done.append(_joined(conv, pieces))
                pieces = []
            conv = row[0]
            pieces.append(SimpleNamespace(**dict(zip(PIECES, row[1:]))))
        if pieces:
            yield _batch([_joined(conv, pieces)], types)

    return each


def repair_conversations(ordered: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of :func:`ordered_turns`, written once.

    Returns one row per conv_id: ``gaps`` (turn numbers missing between the
    first and the last), ``blank``, ``duplicate`` and ``truncated`` (turns by
    their first fault), ``illegal`` (neighbouring turns whose roles may not
    follow each other), ``cost``, ``audit`` (edits in order: Keep, Rerole, Delete,
    Insert), and the edits by piece for :func:`repaired_turns`.

    A null role or text counts as one space, which is no role and blank. A null
    turn number sorts first and never makes a gap. Repeated rows are duplicates.
    Rows without conv_id form one conversation. An empty table gives no rows;
    further columns are ignored.
    """
    conv = {"conv_id": to_arrow_type(ordered.schema["conv_id"].dataType)}
    pieces = map_rows(ordered.select("conv_id", "turn", "role", "fault", "place", "piece")
                      .repartitionByRange("piece", "conv_id").sortWithinPartitions("place"),
                      _parse_pieces(conv | PIECES), _spark_schema(conv | PIECES), arrow=True)
    repairs = map_rows(pieces.repartition("conv_id").sortWithinPartitions("conv_id", "first_place"),
                       _join_pieces(conv | REPAIRS), _spark_schema(conv | REPAIRS), arrow=True)
    return materialize(repairs.withColumn("audit", F.array_join("edits", "")), ordered.sparkSession, "repairs")


def _apply_edits(types: dict[str, pa.DataType]) -> Callable:
    """Turns, each piece led by a row with its edits, to the turns that the edits leave."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, conv, place, top, edits = [], None, None, None, iter(())

        def edited(text: str | None, role: str | None) -> None:
            """Apply the edits up to and with that of a turn; without a turn, those that are left."""
            nonlocal top
            for step, edit in enumerate(edits):
                if edit != "D":
                    initial = role[:1] if edit == "K" else next(r for r in SHIFT[top] if r in ROLES)
                    top = SHIFT[top][initial]
                    done.append((conv, place, step + (text is None), role if edit == "K" else ROLES[initial],
                                 "" if edit == "I" else text))
                if edit != "I":
                    return

        for row in _rows(batches):
            if row is None:
                yield _batch(done, types)
                done.clear()
            elif row[4] is not None:
                edited(None, None)
                conv, place, _, _, edits, top = row
                edits = iter(edits)
            else:
                place = row[1]
                edited(row[3], row[2])
        edited(None, None)
        yield _batch(done, types)

    return each


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place, step, role, text.

    ``place`` and ``step`` give their order. Conversations that lose all their
    turns have no rows.
    """
    conv = {"conv_id": to_arrow_type(ordered.schema["conv_id"].dataType)}
    types = conv | {"place": pa.int64(), "step": pa.int64(), "role": pa.string(), "text": pa.string()}
    edits = repairs.select("conv_id", F.explode(F.arrays_zip("pieces", "places", "tops", "edits")).alias("p")) \
        .select("conv_id", F.col("p.places").alias("place"), F.lit(None).cast("string").alias("role"),
                F.lit(None).cast("string").alias("text"), "p.edits", F.col("p.tops").alias("top"),
                F.col("p.pieces").alias("piece"))
    rows = ordered.select("conv_id", "place", "role", "text", F.lit(None).cast("string").alias("edits"),
                          F.lit(None).cast("string").alias("top"), "piece").union(edits)
    return map_rows(rows.repartition("piece", "conv_id").sortWithinPartitions("place", F.col("edits").isNull())
                    .drop("piece"), _apply_edits(types), _spark_schema(types), arrow=True)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, joined by newlines.

    Turns stream through the hash in order, so a long conversation is never held as a whole.
    """
    conv = {"conv_id": to_arrow_type(turns.schema["conv_id"].dataType)}
    types = conv | {"sha256": pa.string()}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, done = None, None, []
        for row in _rows(batches):
            if row is None:
                yield _batch(done, types)
                done = []
                continue
            if digest and row[0] == conv:
                digest.update(b"\n")
            else:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = row[0], sha256()
            digest.update(f"{row[1]}:{row[2]}".encode("utf-8", "replace"))
        if digest:
            yield _batch([(conv, digest.hexdigest())], types)

    return map_rows(turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
                    .select("conv_id", "role", "text"), each, _spark_schema(types), arrow=True)
