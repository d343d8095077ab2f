"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A repaired conversation may begin with a system turn; user and assistant follow
each other, and the assistant has the last word.  Turns are kept, given another
role or deleted, and empty ones inserted, at the least total cost.

All turns are sorted by conversation and turn and cut into ranges of about equal
size, so that a very long conversation is spread over many tasks.  Each range
finds the cheapest edits of its turns for every role that may come before them
and stand at their end.  Conversations inside a range are then done; the few
that cross a border are put together from these results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sentiframe.llm.edit_paths import EMPTY, EditPaths
from sentiframe.llm.stored import stored
from sentiframe.llm.tasks import text_tasks

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
_CUT_OFF_COST = 5
_BLANK, _DUPLICATE, _CUT_OFF = 1, 2, 3
_SPACES = " \t\n\x0b\x0c\r"
#: What the repaired conversation ends with so far: nothing, or a system, user or assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {"s": {_NOTHING: _SYSTEM}, "u": {_NOTHING: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_WHOLE = -1
_ORDER = ("conv_id", "turn", "role", "text")


def _mapped(rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """``task`` applied to each partition; it yields tuples, which are sent back in batches."""
    types = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(lambda batches: _batches(task(batches), types), schema)


def with_faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with how many ``copies`` there are, and their ``fault``: blank 1, duplicate 2, cut off 3, else 0.

    A duplicate repeats role and text of an earlier turn; a further copy of the
    same turn is one too, but is told by ``copies``.  A text is cut off if its
    last character, white space aside, is none of ``. ! ?``.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = stored(rows.groupBy(*_ORDER).agg(F.count(F.lit(1)).alias("copies")), "conversation-turns")
    bare = F.rtrim("text", F.lit(_SPACES))
    rows = rows.withColumn("blank", bare == "").withColumn("whole", F.right(bare, F.lit(1)).isin(".", "!", "?"))
    said = rows.withColumn("said", F.sha2("text", 256))
    first = said.groupBy("conv_id", "role", "said").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times"))
    first = first.filter("times > 1").withColumnsRenamed({"conv_id": "_conv", "role": "_role", "said": "_said"})
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("said") == F.col("_said"))
    fault = F.when(F.col("blank"), _BLANK).when(F.struct("turn") > F.col("first"), _DUPLICATE).when(~F.col("whole"), _CUT_OFF)
    return said.join(first, same, "left").select(*_ORDER, "copies", F.coalesce(fault, F.lit(0)).alias("fault"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


def _cheapest(turns: list[tuple], start: int) -> dict[int, tuple[int, str]]:
    """Cost and edits of the cheapest way to each possible end, after ``start``; of equal costs the edits that sort first."""
    paths = EditPaths()

    def offer(found: dict, end: int, cost: int, path: int, edit: str) -> None:
        old = found.get(end)
        if old is None or cost <= old[0]:
            new = paths.add(path, edit)
            if old is None or cost < old[0] or paths.before(new, old[1]):
                found[end] = (cost, new)

    def insert(found: dict) -> dict:
        for role in "ua":  # more than two in a row never help
            for end, (cost, path) in list(found.items()):
                if end in _NEXT[role]:
                    offer(found, _NEXT[role][end], cost + _COST[INSERT], path, INSERT)
        return found

    best = insert({start: (0, EMPTY)})
    for _, initial, copies, fault in turns:
        for copy in range(copies):
            found: dict[int, tuple[int, int]] = {}
            for end, (cost, path) in best.items():
                offer(found, end, cost + _COST[DELETE], path, DELETE)
                if copy or fault in (_BLANK, _DUPLICATE):
                    continue
                extra = _CUT_OFF_COST if fault == _CUT_OFF else 0
                for edit, roles in ((KEEP, initial), (REROLE, "ua")):
                    for role in roles:
                        if end in _NEXT.get(role, ()):
                            offer(found, _NEXT[role][end], cost + _COST[edit] + extra, path, edit)
            best = insert(found)
    return {end: (cost, paths.text(path)) for end, (cost, path) in best.items()}


def _finished(ends: dict[int, tuple[int, str]]) -> tuple[int, str]:
    return min(ends[end] for end in (_NOTHING, _ASSISTANT) if end in ends)


def _range_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edits of the conversations in one range; those at its borders for every start and end."""
    part = TaskContext.get().partitionId()
    groups = ((conv, list(turns)) for conv, turns in groupby(_rows(batches), key=lambda r: r[0]))
    here, first = next(groups, None), True
    while here:
        after = next(groups, None)
        conv, turns = here
        if first or after is None:
            for start in range(4):
                for end, (cost, audit) in _cheapest(turns, start).items():
                    yield conv, part, start, end, cost, audit
        else:
            yield conv, part, _NOTHING, _WHOLE, *_finished(_cheapest(turns, _NOTHING))
        here, first = after, False


def _joined(pieces: pd.DataFrame) -> pd.DataFrame:
    """Edits of a conversation that lies in several ranges."""
    ends = {_NOTHING: (0, "")}
    for _, piece in pieces.sort_values("part", kind="stable").groupby("part"):
        found: dict[int, tuple[int, str]] = {}
        for start, end, cost, audit in piece[["start", "end", "cost", "audit"]].itertuples(index=False):
            if start in ends:
                way = (ends[start][0] + cost, ends[start][1] + audit)
                found[end] = min(found.get(end, way), way)
        ends = found
    cost, audit = _finished(ends)
    return pd.DataFrame({"conv_id": pieces["conv_id"].iloc[:1], "cost": cost, "audit": audit})


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """``(conv_id, cost, audit)``: for the turns of ``with_faults`` the cheapest edits, one letter each, in order.

    ``K`` keeps a turn, ``R`` makes it the user's or the assistant's, ``D``
    deletes it and ``I`` inserts an empty one.  Blank and duplicate turns are
    deleted; a turn that is cut off costs extra if it stays.
    """
    text_tasks(faults.sparkSession)
    ordered = faults.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    narrow = ordered.select("conv_id", F.left("role", F.lit(1)).alias("initial"), "copies", "fault")
    edits = stored(_mapped(narrow, _range_edits, "conv_id long, part int, start int, end int, cost long, audit string"), "conversation-edits")
    crossing = edits.filter(F.col("end") != _WHOLE).groupBy("conv_id").applyInPandas(_joined, "conv_id long, cost long, audit string")
    return edits.filter(F.col("end") == _WHOLE).select("conv_id", "cost", "audit").unionByName(crossing)


def _replayed(audit: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """``(edit, role, text, turn)`` for each edit; deleted turns have no role, inserted ones no turn."""
    left = len(audit) - audit.count(DELETE)
    for edit in audit:
        turn = None if edit == INSERT else next(turns)
        if edit == DELETE:
            yield edit, None, None, turn
            continue
        role = turn[3] if edit == KEEP else "assistant" if left % 2 else "user"
        yield edit, role, turn[4] if turn else "", turn
        left -= 1


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, cost, audit, turns)`` from rows in which each conversation's edits come before its turns."""
    for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
        edits = next(rows)
        yield conv, edits[5], edits[4], (r for r in rows for _ in range(r[5]))


def _with_edits(faults: DataFrame, edits: DataFrame) -> DataFrame:
    """The edits and then the turns of each conversation, in order within a task."""
    heads = edits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.col("cost").alias("copies"), F.lit(0).alias("fault"))
    rows = heads.unionByName(faults.withColumn("kind", F.lit(1)))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv_id, place, edit, role, text)``, with places from 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read.  A null role or text counts as one space, turns without a number
    come first, and turns with the same number are ordered by role and text.
    Conversations of which nothing is left have no rows.
    """

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, _, audit, said in _conversations(batches):
            kept = (e[:3] for e in _replayed(audit, said) if e[0] != DELETE)
            for place, edit in enumerate(kept):
                yield conv, place, *edit

    faults = with_faults(turns)
    return _mapped(_with_edits(faults, cheapest_edits(faults)), edited, "conv_id long, place long, edit string, role string, text string")


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation what was wrong, the edits that mend it, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers; ``illegal`` counts neighbours other
    than system and user, user and assistant, or assistant and user.  The digest
    is the SHA-256 of the repaired turns as lines ``role:text``.  A digest can
    only be computed in order, so one task reads a conversation's texts for it,
    one after another.  See ``repaired_turns`` for the input.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, cost, audit, said in _conversations(batches):
            digest, parted = hashlib.sha256(), b""
            faults, illegal, numbers = [0] * 4, 0, 0
            lowest = last = before = same = None
            for _, role, text, row in _replayed(audit, said):
                if role is not None:
                    digest.update(parted + f"{role}:{text}".encode())
                    parted = b"\n"
                if row is None:
                    continue
                number, initial = row[2], row[3][:1]
                faults[_DUPLICATE if row is same and row[6] != _BLANK else row[6]] += 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                if number is not None and number != last:
                    lowest, last, numbers = number if lowest is None else lowest, number, numbers + 1
                before, same = initial, row
            gaps = 0 if lowest is None else last - lowest + 1 - numbers
            yield conv, gaps, *faults[1:], illegal, cost, audit, digest.hexdigest()

    faults = with_faults(turns)
    return _mapped(_with_edits(faults, cheapest_edits(faults)), reported, _REPORT)
