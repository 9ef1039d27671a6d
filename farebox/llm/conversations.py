"""Least-cost repair of the structure of conversations.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn.
Rows may be kept, given the other role or deleted, and empty turns may be inserted; each edit has a cost. The
cheapest repair is a lightest derivation in Knuth's sense: the item (place, role before it) stands for
all repairs of the rows up to a place, every edit deduces a further item from it, and an agenda pops items by
cost and audit, the initials of the edits so far. A deduction never lowers its item's value, so the first pop of an item
is final. Repairs of equal cost are decided by the smaller audit.

A conversation is cut into pieces of bounded size, which may lie in different tasks. Each is solved for every role
that may stand before it; a second agenda deduces whole conversations from these results. No task holds the
texts of a whole conversation.

Defined cases: rows are taken by turn, NULL first, then by role and text. A NULL text is blank, and a row with a NULL
role can't be kept. Columns other than conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from farebox.llm.storage import stored
from farebox.llm.text import blocks

#: The role that may follow each role's initial; "" stands for the start. A system turn may only come first.
FOLLOWING = {"": "user", "s": "user", "u": "assistant", "a": "user"}
COMPLETE = ("", "a")
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
PIECE_ROWS, PIECE_BYTES = 500, 1 << 20

ROW = "struct<turn:long,role:string,text:string>"
STEP = "struct<before:string,after:string,cost:long,audit:string>"


def lightest_derivations(axiom: tuple, deduce: Callable[[tuple, tuple], Iterable[tuple]], goal: tuple | None = None) -> dict[tuple, tuple]:
    """The least value of every item that can be deduced from the axiom, or of those final before the goal.

    ``deduce(item, value)`` gives (value, item) pairs, none with a smaller value than the one given.
    """
    agenda, final = [axiom], {}
    while agenda and goal not in final:
        value, item = heappop(agenda)
        if item not in final:
            final[item] = value
            for found in deduce(item, value):
                heappush(agenda, found)
    return final


def solve_piece(rows: list[tuple[str | None, str | None]], before: str) -> list[dict]:
    """The cheapest repair of rows, given as (initial of the role, fault), for each role they can end with."""
    def edits(item: tuple, value: tuple) -> Iterator[tuple]:
        (place, last), (cost, _, audit) = item, value
        role = FOLLOWING[last][0]
        yield (cost + INSERT, place, audit + "I"), (place, role)
        if place < len(rows):
            initial, fault = rows[place]
            yield (cost + DELETE, place + 1, audit + "D"), (place + 1, last)
            if fault not in ("blank", "duplicate"):
                kept = cost + TRUNCATED * (fault == "truncated")
                yield (kept + REROLE, place + 1, audit + "R"), (place + 1, role)
                if initial == role or (initial, last) == ("s", ""):
                    yield (kept, place + 1, audit + "K"), (place + 1, initial)

    final = lightest_derivations(((0, 0, ""), (0, before)), edits)
    return [{"before": before, "after": last, "cost": cost, "audit": audit}
            for (place, last), (cost, _, audit) in final.items() if place == len(rows)]


def solve_conversation(pieces: list[list[dict]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation, from the repairs of its pieces."""
    goal = (len(pieces) + 1, "")

    def join(item: tuple, value: tuple) -> Iterator[tuple]:
        (place, last), (cost, _, audit) = item, value
        if place < len(pieces):
            for step in pieces[place]:
                if step["before"] == last:
                    yield (cost + step["cost"], place + 1, audit + step["audit"]), (place + 1, step["after"])
        elif last in COMPLETE:
            yield (cost, place + 1, audit), goal

    cost, _, audit = lightest_derivations(((0, 0, ""), (0, "")), join, goal)[goal]
    return cost, audit


def sorted_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def in_batches(rows: Iterable[dict], schema: pa.Schema, size: Callable[[dict], int], limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``limit`` in size."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def marked(turns: DataFrame) -> DataFrame:
    """The rows with the initial of their role and their first fault: blank, duplicate (role and text stood
    earlier in the conversation), truncated (no end of a sentence at the end), or NULL."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = F.when(F.col("text").isNull() | ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank") \
        .when(F.col("earlier") > 1, "duplicate").when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    return rows.withColumn("earlier", earlier).withColumns({"initial": F.substring("role", 1, 1), "fault": fault})


def solved_pieces(rows: DataFrame) -> DataFrame:
    """Consecutive rows of each conversation, with the cheapest repairs for every role before them."""
    key = rows.schema["conv_id"]
    schema = T.StructType([key]).add("piece", "long").add("illegal", "long").add("first", "string").add("last", "string") \
        .add("rows", T.ArrayType(T._parse_datatype_string(ROW))).add("steps", T.ArrayType(T._parse_datatype_string(STEP)))
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for _, conversation in groupby(sorted_rows(blocks(batches)), itemgetter("conv_id")):
            held, size = [], 0
            for row in conversation:
                held.append(row)
                size += len(row["text"] or "")
                if len(held) == PIECE_ROWS or size >= PIECE_BYTES:
                    yield held
                    held, size = [], 0
            if held:
                yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32

        def pieces() -> Iterator[dict]:
            for number, held in enumerate(cut(batches)):
                initials = [row["initial"] for row in held]
                codes = [(row["initial"], row["fault"]) for row in held]
                yield {"conv_id": held[0]["conv_id"], "piece": first + number, "first": initials[0], "last": initials[-1],
                       "illegal": sum(map(illegal, initials, initials[1:])), "rows": [{k: row[k] for k in ("turn", "role", "text")} for row in held],
                       "steps": [step for before in FOLLOWING for step in solve_piece(codes, before)]}

        yield from in_batches(pieces(), arrow, lambda piece: 200 + sum(len(row["text"] or "") for row in piece["rows"]))

    order = ["conv_id", *[F.asc_nulls_first(c) for c in ("turn", "role", "text")], "earlier"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema)


def illegal(one: str | None, other: str | None) -> bool:
    """Whether two adjacent roles, by their initials, can't stand in a sound conversation."""
    return (one, other) not in (("s", "u"), ("u", "a"), ("a", "u"))


def solved_conversations(pieces: DataFrame) -> DataFrame:
    """Cost, audit and adjacent illegal roles of each conversation, and what each of its pieces has to do."""
    schema = T.StructType([pieces.schema["conv_id"]]).add("illegal", "long").add("cost", "long").add("audit", "string") \
        .add("parts", T.ArrayType(T._parse_datatype_string("struct<piece:long,edits:string,position:long,odd:boolean>")))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            for key, rows in groupby(sorted_rows(batches), itemgetter("conv_id")):
                held = list(rows)
                cost, audit = solve_conversation([piece["steps"] for piece in held])
                borders = sum(illegal(a["last"], b["first"]) for a, b in zip(held, held[1:]))
                yield {"conv_id": key, "illegal": borders + sum(piece["illegal"] for piece in held), "cost": cost, "audit": audit,
                       "parts": list(parts(audit, [(piece["piece"], piece["length"]) for piece in held]))}

        yield from in_batches(conversations(), arrow, lambda row: 100 + len(row["audit"]))

    narrow = pieces.select("*", F.size("rows").alias("length")).drop("rows")
    return narrow.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(run, schema)


def parts(audit: str, pieces: list[tuple[int, int]]) -> Iterator[dict]:
    """The edits of each piece, given by number and rows, and how many repaired rows stand before it."""
    odd = (len(audit) - audit.count("D")) % 2 == 1
    start = position = 0
    for place, (piece, length) in enumerate(pieces):
        end = start
        while length:
            length -= audit[end] != "I"
            end += 1
        edits = audit[start:] if place == len(pieces) - 1 else audit[start:end]
        yield {"piece": piece, "edits": edits, "position": position, "odd": odd}
        start, position = end, position + len(edits) - edits.count("D")


def repaired_rows(pieces: DataFrame, conversations: DataFrame) -> DataFrame:
    """The rows of all repaired conversations: conv_id, position, edit, turn, role, text."""
    schema = T.StructType([pieces.schema["conv_id"]]).add("position", "long").add("edit", "string") \
        .add("turn", "long").add("role", "string").add("text", "string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for piece in sorted_rows(batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
                given, position = iter(piece["rows"]), piece["position"]
                for edit in piece["edits"]:
                    row = {"turn": None, "role": None, "text": ""} if edit == "I" else next(given)
                    if edit != "D":
                        # Of an odd number of rows the first is the system's; the others alternate.
                        role = row["role"] if edit == "K" else ("user", "assistant")[(position - piece["odd"]) % 2]
                        yield {"conv_id": piece["conv_id"], "position": position, "edit": edit, **row, "role": role}
                        position += 1

        yield from in_batches(rows(), arrow, lambda row: 50 + len(row["text"]))

    edits = conversations.select(F.inline("parts"))
    return pieces.select("conv_id", "piece", "rows").join(edits, "piece").mapInArrow(run, schema)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired rows, and one row per conversation: conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated, illegal, cost, audit."""
    rows = marked(turns)
    pieces = stored(solved_pieces(rows), "conversation-pieces")
    conversations = stored(solved_conversations(pieces), "conversations")
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    return repaired_rows(pieces, conversations), counts.join(conversations.drop("parts"), "conv_id")


def text_digests(rows: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the SHA-256 of each conversation's ``role:text`` lines by position, read as a stream."""
    schema = T.StructType([rows.schema["conv_id"]]).add("repaired_sha256", "string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[dict]:
            for key, conversation in groupby(sorted_rows(blocks(batches)), itemgetter("conv_id")):
                digest = hashlib.sha256()
                for row in conversation:
                    digest.update(f"{chr(10) if row['position'] else ''}{row['role']}:{row['text']}".encode())
                yield {"conv_id": key, "repaired_sha256": digest.hexdigest()}

        yield from in_batches(digests(), arrow, lambda row: 100)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: what was wrong, the repair's cost and audit, and the digest of the
    repaired text. A conversation without rows in ``turns`` has zeros and empty texts."""
    rows, report = repair(turns)
    found = conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(text_digests(rows), "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
