"""Repair the turn structure of conversations at the least cost.

Each turn may be kept, given the role user or assistant, or deleted, and empty
turns may be inserted, until the roles read: perhaps a system turn, then user and
assistant in alternation, ending with the assistant.  The cheapest repair is a
lightest derivation.  An item says that the turns so far can be brought to a state
of that role grammar; an edit leads from one item to the next and adds its cost
and its letter to the audit.  Weights never fall on the way, so items taken from
the agenda in order of (cost, audit) are final.  Long conversations are derived in
blocks, which are items themselves and are joined in pairs.

Turns are sorted over the whole cluster, so one long conversation is spread over
many tasks; only one letter per turn is ever gathered.  The repaired texts are
streamed past their repair plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweather.llm.text import present, strip_spaces

RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLOCK = 12
# A turn's code: its fault and its role's initial.
FAULTS = ("sound", "truncated", "blank", "duplicate")
INITIALS = ("s", "u", "a", "")
CODES = {chr(ord("A") + 4 * i + j): (fault, initial)
         for i, fault in enumerate(FAULTS) for j, initial in enumerate(INITIALS)}
# States of the role grammar: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)

Weight = tuple[int, str]
Spans = dict[tuple[int, int], Weight]


def edits(code: str) -> list[tuple[int, str, str]]:
    """Cost, audit letter and resulting role initial of each edit of a turn; no initial if deleted."""
    fault, initial = CODES[code]
    found = [(DELETE_COST, "D", "")]
    if fault in ("sound", "truncated"):
        extra = TRUNCATED_COST * (fault == "truncated")
        found += [(RENAME_COST + extra, "R", "u"), (RENAME_COST + extra, "R", "a")]
        found += [(extra, "K", initial)] if initial else []
    return found


def _block(codes: str) -> Spans:
    """The lightest derivation of a few turns from each state of the grammar to each other one."""
    spans = {}
    for start in STATES:
        agenda: list[tuple[int, str, int, int]] = [(0, "", 0, start)]
        final = set()
        while agenda:
            cost, audit, at, state = heappop(agenda)
            if (at, state) in final:
                continue
            final.add((at, state))
            if at == len(codes):
                spans[start, state] = (cost, audit)
            else:
                for price, letter, initial in edits(codes[at]):
                    onward = MOVES.get((state, initial)) if initial else state
                    if onward is not None:
                        heappush(agenda, (cost + price, audit + letter, at + 1, onward))
            for initial in "ua":
                if (state, initial) in MOVES:
                    heappush(agenda, (cost + INSERT_COST, audit + "I", at, MOVES[state, initial]))
    return spans


def _joined(left: Spans, right: Spans) -> Spans:
    """Derivations of two neighbouring spans, joined at every state between them."""
    spans: Spans = {}
    for (start, middle), (cost, audit) in left.items():
        for end in STATES:
            if (middle, end) in right:
                more, rest = right[middle, end]
                weight = (cost + more, audit + rest)
                spans[start, end] = min(weight, spans.get((start, end), weight))
    return spans


@lru_cache(maxsize=50_000)
def _known(codes: str) -> Spans:
    return _block(codes)


def derive(codes: str) -> Spans:
    """The lightest derivations of any number of turns, by halves."""
    if len(codes) <= BLOCK:
        return _known(codes)
    half = len(codes) // 2
    return _joined(derive(codes[:half]), derive(codes[half:]))


def lightest_repair(codes: str) -> Weight:
    """The least cost and, of the edits with that cost, the audit that comes first in ASCII order."""
    spans = derive(codes)
    return min(spans[START, end] for end in COMPLETE if (START, end) in spans)


def _turns(turns: DataFrame) -> DataFrame:
    """The given turns in the form used here; the order of a conversation is that of the columns after its id.

    Turns with equal numbers come in order of role and text, of which the
    opening and a hash stand for the whole.
    """
    role, text = present(F.col("role")), present(F.col("text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        F.left(text, F.lit(40)).alias("opening"), F.xxhash64(role, text).alias("text_key"), text.alias("text"))


ORDER = ("turn", "role", "opening", "text_key")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), schema)],
                                         schema=schema)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate`` and ``truncated`` (turns by first fault),
    ``illegal`` (neighbouring turns out of order), ``cost`` and ``audit`` (K, R, D
    and I for turns kept, renamed, deleted and inserted).  Ids are whole numbers.
    Nulls in role and text count as empty, null turn numbers come first.  Other
    columns are ignored, and an empty table gives no rows.
    """
    visible = strip_spaces(F.col("text"))
    marked = _turns(turns).select("conv_id", *ORDER, (visible == "").alias("blank"),
                                  (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("open_end"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "text_key").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), 2).when(seen, 3).when(F.col("open_end"), 1).otherwise(0)
    known = F.array_position(F.array(*[F.lit(i) for i in INITIALS[:3]]), F.left("role", F.lit(1)))
    code = F.char(F.lit(ord("A") - 1) + 4 * fault + F.when(known > 0, known).otherwise(4))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for conv_id, found in groupby(_rows(batches), itemgetter(0)):
                _, numbers, codes = zip(*found)
                known = [number for number in numbers if number is not None]
                yield (conv_id, TaskContext.get().partitionId(), "".join(codes), len(set(known)),
                       min(known, default=None), max(known, default=None))
        return _batches(pieces(), PIECE)

    # A conversation that starts in one range and ends in another comes in several pieces.
    pieces = (marked.select("conv_id", *ORDER, code.alias("code")).repartitionByRange("conv_id", *ORDER)
              .sortWithinPartitions("conv_id", *ORDER).select(F.col("conv_id").cast("long"), "turn", "code")
              .mapInArrow(gather, "conv_id long, part int, codes string, turns long, low long, high long"))
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("part", "codes", "turns", "low", "high"))).alias("pieces"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_report(conv_id, pieces) for conv_id, pieces in _rows(batches)), REPORT)

    return whole.mapInArrow(repair, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                    "illegal long, cost long, audit string")


PIECE = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("codes", pa.string()), ("turns", pa.int64()),
                   ("low", pa.int64()), ("high", pa.int64())])
REPORT = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                   + [("audit", pa.string())])


def _report(conv_id: int | None, pieces: list[dict]) -> tuple:
    """One row of :func:`plan_repairs` from the pieces of a conversation in order."""
    codes = "".join(piece["codes"] for piece in pieces)
    dated = [piece for piece in pieces if piece["turns"]]
    # A turn number may end one piece and open the next.
    distinct = sum(piece["turns"] for piece in dated) - sum(a["high"] == b["low"] for a, b in pairwise(dated))
    gaps = dated[-1]["high"] - dated[0]["low"] + 1 - distinct if dated else 0
    faults = [sum(codes.count(code) for code, (name, _) in CODES.items() if name == fault)
              for fault in ("blank", "duplicate", "truncated")]
    roles = [CODES[code][1] for code in codes]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
    return (conv_id, gaps, *faults, illegal, *lightest_repair(codes))


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Turn each conversation's plan and the turns after it into ``conv_id, position, edit, role, text``."""
    conv_id, audit, at, position, state = None, "", 0, 0, START
    for row_id, plan, role, text in rows:
        if plan is not None:
            conv_id, audit, at, position, state = row_id, plan, 0, 0, START
        else:
            edit, at = audit[at], at + 1
            if edit != "D":
                role = role if edit == "K" else "assistant" if state == USER else "user"
                yield conv_id, position, edit, role, text
                position, state = position + 1, MOVES[state, role[0]]
        while audit[at:at + 1] == "I":
            role = "assistant" if state == USER else "user"
            yield conv_id, position, "I", role, ""
            at, position, state = at + 1, position + 1, MOVES[state, role[0]]


def _planned(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, then its turns in order: ``conv_id, audit, role, text``."""
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    return (rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.isnull("audit"), *ORDER)
            .select(F.col("conv_id").cast("long"), "audit", "role", "text"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Carry out ``plans``, made by :func:`plan_repairs` for the same ``turns``.

    Returns ``conv_id, position, edit, role, text``; deleted turns are gone and
    inserted ones have an empty text.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])
    return _planned(turns, plans).mapInArrow(lambda batches: _batches(_apply(_rows(batches)), schema),
                                             "conv_id long, position long, edit string, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of each repaired conversation, written as lines ``role:text``.

    A conversation's turns pass one after the other, whatever their number.
    Conversations with no turn left are not returned.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, repaired in groupby(_apply(_rows(batches)), itemgetter(0)):
                whole = sha256()
                for _, position, _, role, text in repaired:
                    whole.update(("\n" * (position > 0) + f"{role}:{text}").encode())
                yield conv_id, whole.hexdigest()
        return _batches(digests(), schema, 200)

    return _planned(turns, plans).mapInArrow(digest, "conv_id long, repaired_sha256 string")
