"""Repair conversations with the cheapest edits, so that user and assistant take turns.

A sound conversation is empty, or a system turn may open it and then each user
turn is followed by an assistant turn. Its turns are kept (K), given another
role (R) or deleted (D), and empty turns are inserted (I). The cheapest edits are
a shortest path through a small graph: where the conversation stands (nothing
yet, after the system turn, after a user turn, complete) by the turns read.

A path's weight is one whole number. Its high digits hold the cost, and each
further digit holds one letter of the edits, first letter first; digits that are
not used stay zero. So the least number is the cheapest path, and the first one
in ASCII order among equally cheap ones.

Conversations may be of any length. Sorted turns are cut into segments, and a
task finds the best path through a segment from and to every state. A second step
reads only these paths, segment after segment, and chooses among them: paths
that end with a turn never continue one another, so their order stays as it is
whatever follows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.operators.materialize import materialize
from tidewatch.session import ship_package

LETTERS = "DIKR"
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
#: What a truncated turn costs if it isn't deleted.
TRUNCATED_COST = 3
SEGMENT_TURNS, SEGMENT_CHARS, BATCH_ROWS = 512, 1 << 22, 10_000
WHITE_SPACE = " \t\n\v\f\r"

_NOTHING, _SYSTEM, _USER, _COMPLETE = range(4)
_AFTER = {(_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _COMPLETE, (_COMPLETE, "u"): _USER}
#: The role that the next turn can be given, by state.
_ROLE = ("user", "user", "assistant", "user")
#: Turns to insert at the end, by state.
_MISSING = (0, 2, 1, 0)
_BITS = 3


@lru_cache(200_000)
def segment_paths(turns: str) -> str:
    """The best path from every state to every other: "cost letters", or nothing where there is none.

    ``turns`` has a letter per turn: the initial of its role (``x`` for a role
    that cannot stay), in upper case if it is truncated, or ``-`` if it must go.
    """
    digits = 3 * len(turns)  # two turns inserted before each one are enough
    price = 1 << _BITS * digits
    weight_of = {x: (COSTS[x] * price, i + 1) for i, x in enumerate(LETTERS)}
    fields = []
    for first in range(4):
        best = {first: (0, digits)}
        for turn in turns:
            after: dict[int, tuple[int, int]] = {}

            def offer(state: int, weight: int, left: int, letter: str, extra: int = 0) -> tuple[int, int, int]:
                cost, digit = weight_of[letter]
                path = weight + cost + extra + (digit << _BITS * (left - 1)), left - 1
                if letter != "I":
                    after[state] = min(after.get(state, path), path)
                return state, *path

            late = TRUNCATED_COST * price if turn.isupper() else 0
            for state, (weight, left) in best.items():
                for inserted in range(3):
                    if inserted:
                        state, weight, left = offer(_AFTER[state, _ROLE[state][0]], weight, left, "I")
                    offer(state, weight, left, "D")
                    if turn != "-":
                        offer(_AFTER[state, _ROLE[state][0]], weight, left, "R", late)
                        if (state, turn.lower()) in _AFTER:
                            offer(_AFTER[state, turn.lower()], weight, left, "K", late)
            best = after
        for last in range(4):
            weight, left = best.get(last, (None, 0))
            fields.append("" if weight is None else f"{weight >> _BITS * digits} " + "".join(
                LETTERS[(weight >> _BITS * i & 7) - 1] for i in range(digits - 1, left - 1, -1)))
    return ",".join(fields)


@lru_cache(200_000)
def _parsed(paths: str) -> list[list[tuple[int, str] | None]]:
    fields = [(int(x.split(" ")[0]), x.split(" ")[1]) if x else None for x in paths.split(",")]
    return [fields[i:i + 4] for i in range(0, 16, 4)]


def choose_paths(segments: Iterable[str]) -> list[tuple[int, int]]:
    """First and last state of the best path through each segment of one conversation."""
    best, back = {_NOTHING: (0, 0)}, []  # cost and place in ASCII order, by state
    for paths in segments:
        offers: dict[int, tuple] = {}
        for first, (cost, place) in best.items():
            for last, path in enumerate(_parsed(paths)[first]):
                if path:
                    offer = cost + path[0], place, path[1], first
                    offers[last] = min(offers.get(last, offer), offer)
        order = sorted(offers, key=lambda s: offers[s][1:3])
        best = {s: (offers[s][0], order.index(s)) for s in offers}
        back.append({s: offers[s][3] for s in offers})
    at, chosen = min(best, key=lambda s: (best[s][0] + COSTS["I"] * _MISSING[s], best[s][1])), []
    for first in reversed(back):
        chosen.append((first[at], at))
        at = first[at]
    return chosen[::-1]


# --------------------------------------------------------------------------
# Spark steps
# --------------------------------------------------------------------------

def _symbol(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "-"
    x = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return x.upper() if fault else x


def _mapped(df: DataFrame, step: Callable[[pa.Schema], Callable], columns: str) -> DataFrame:
    return df.mapInArrow(step(to_arrow_schema(StructType.fromDDL(columns))), columns)


def _segment_batches(schema: pa.Schema):
    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        part, at, held, size = TaskContext.get().partitionId(), 0, [], 0
        for row in chain(_rows(batches), [None]):
            if held and (row is None or row[0] != held[0][0] or len(held) == SEGMENT_TURNS or size > SEGMENT_CHARS):
                ids, turns, roles, texts, faults = zip(*held)
                yield ids[0], part, at, segment_paths("".join(map(_symbol, roles, faults))), roles[-1][:1], turns, roles, texts, faults
                at, held, size = at + len(held), [], 0
            if row is not None:
                held.append(row)
                size += len(row[3])
    return lambda batches: _packed(segments(batches), schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _chars(value) -> int:
    return len(value) if isinstance(value, str) else sum(map(_chars, value)) if isinstance(value, tuple) else 0


def _packed(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in chain(rows, [None]):
        if held and (row is None or len(held) == BATCH_ROWS or size > SEGMENT_CHARS):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
        if row is not None:
            held.append(row)
            size += _chars(row)


def _choose_batches(schema: pa.Schema):
    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in groupby(_rows(batches), key=lambda r: r[0]):
            seen: list[tuple] = []  # a few numbers for each segment; its paths are read and forgotten

            def paths() -> Iterator[str]:
                for _, part, at, found, ending in group:
                    seen.append((part, at, ending))
                    yield found

            for i, (first, last) in enumerate(choose_paths(paths())):
                part, at, _ = seen[i]
                yield part, at, first, _MISSING[last] if i == len(seen) - 1 else 0, last, seen[i - 1][2] if i else None
    return lambda batches: _packed(chosen(batches), schema)


def _edit_batches(schema: pa.Schema):
    def edits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, part, at, paths, _, turns, roles, texts, faults, first, tail, last, before in _rows(batches):
            state, row, k = first, 0, 0
            for letter in _parsed(paths)[first][last][1] + "I" * tail:
                place = (part << 40) + 4 * (at + row) + k
                if letter == "I":
                    yield conv, place, letter, COSTS[letter], None, _ROLE[state], "", None, None, None
                    state, k = _AFTER[state, _ROLE[state][0]], k + 1
                    continue
                old, fault = roles[row], faults[row]
                new = _ROLE[state] if letter == "R" else old
                cost = COSTS[letter] + (TRUNCATED_COST if fault == "truncated" and letter != "D" else 0)
                follows = None if before is None else before + old[:1] in ("su", "ua", "au")
                yield conv, place, letter, cost, turns[row], new, texts[row], old, fault, follows
                if letter != "D":
                    state = _AFTER[state, new[0]]
                before, row, k = old[:1], row + 1, 0
    return lambda batches: _packed(edits(batches), schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits of every conversation, one row each, that repair it at least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are read in
    order of ``turn`` (nulls first), ties by role and text. A turn is blank
    (no character but white space), a duplicate (role and text stand in an
    earlier turn) or truncated (it doesn't end in ``.``, ``!`` or ``?``); the
    first that applies is its ``fault``. Blank turns and duplicates are deleted.

    Columns: ``conv_id``; ``place``, the order of edits in a conversation;
    ``edit`` (D, I, K or R) and its ``cost``; ``turn``, ``role`` and ``text`` as
    repaired (for D as they were); ``old_role``; ``fault``; ``follows``: whether
    the turn could follow the one before it as they were (null for the first).
    Null roles and texts count as empty; rows without ``conv_id`` are one
    conversation; repeated rows are duplicates; other columns are ignored; an
    empty table gives an empty result.
    """
    ship_package(turns.sparkSession)
    conv = turns.schema["conv_id"].dataType.simpleString()
    rows = materialize(
        turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .withColumn("key", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256))
        .withColumn("id", F.monotonically_increasing_id()), "turns")
    # The first of equal turns is no duplicate. Ids meet in the join, so a turn repeated very often splits well.
    firsts = (rows.groupBy("conv_id", "key").agg(F.min(F.struct("turn", "id")).alias("first"))
              .select(F.col("first.id").alias("id"), F.lit(True).alias("new")))
    ending = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(ending == "", "blank").when(F.col("new").isNull(), "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    order = ["conv_id", "turn", "role", "text", "id"]
    marked = materialize(rows.join(firsts, "id", "left").select(*order, fault.alias("fault")), "turns_marked")
    segments = materialize(_mapped(marked.repartitionByRange(*order).sortWithinPartitions(*order).drop("id"), _segment_batches,
                                   f"conv_id {conv}, part int, at long, paths string, ending string, turns array<long>, "
                                   "roles array<string>, texts array<string>, faults array<string>"), "turn_segments")
    chosen = _mapped(segments.select("conv_id", "part", "at", "paths", "ending").repartition("conv_id").sortWithinPartitions("conv_id", "part", "at"),
                     _choose_batches, "part int, at long, first int, tail int, last int, before string")
    return _mapped(segments.join(chosen, ["part", "at"]).select(*segments.columns, "first", "tail", "last", "before"), _edit_batches,
                   f"conv_id {conv}, place long, edit string, cost int, turn long, role string, text string, old_role string, "
                   "fault string, follows boolean")


def _report_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for conv, edits in groupby(_rows(batches), key=lambda r: r[0]):
        counts, cost, breaks, letters, digest, turns = Counter(), 0, 0, [], hashlib.sha256(), []
        for _, _, letter, price, turn, role, text, _, fault, follows in edits:
            letters.append(letter)
            counts[fault] += 1
            cost += price
            breaks += follows is False
            if turn is not None and turns[-1:] != [turn]:
                turns = [*turns[:1], turn]
                counts["turns"] += 1
            if letter != "D":
                digest.update(b"\n" * (counts["left"] > 0) + f"{role}:{text}".encode())
                counts["left"] += 1
        yield (conv, turns[-1] - turns[0] + 1 - counts["turns"] if turns else 0, counts["blank"], counts["duplicate"], counts["truncated"],
               breaks, cost, "".join(letters), digest.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``.

    ``gaps``: numbers missing between its least and greatest ``turn``;
    ``blank``, ``duplicate``, ``truncated``: turns by fault; ``illegal``: turns
    that can't follow the one before; ``cost`` and letters (``audit``) of the
    edits; ``repaired_sha256`` of the repaired turns, written ``role:text`` and
    joined by line feeds. An empty table gives an empty result.
    """
    ship_package(edits.sparkSession)
    conv = edits.schema["conv_id"].dataType.simpleString()
    return _mapped(edits.repartition("conv_id").sortWithinPartitions("conv_id", "place"), lambda schema: lambda b: _packed(_report_rows(b), schema),
                   f"conv_id {conv}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                   "repaired_sha256 string")
