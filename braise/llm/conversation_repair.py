"""Repair of chat conversations at the least cost: an optional system turn, then user and assistant by turns.

A row's role and fault make one symbol, and equal neighbours make a run.  What
a row may cost from each state of the conversation is a min-plus matrix.  Its
binary powers are kept, so a run of ``n`` equal rows takes ``log n`` products.
Going back over the runs gives the least cost from every state.  Going forward
from the start then picks the edits.

Rows of one turn are ordered by role and by a digest of their text.  Texts stay
out of the search: only runs of a conversation meet in one task, which take no
more room than the audit that comes out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braise.llm.quality_rules import SPACES

INFINITE = float("inf")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Where a conversation stands: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after the one turn that may be inserted or given a new role in each state.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: What is still to be paid when no row is left: a conversation ends empty or after an assistant turn.
CLOSING = (0, 2 * INSERT, INSERT, 0)
#: States in which a row of each role can stay, and the state after it.
KEPT = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "-": {}}
LEGAL = {"su", "ua", "au"}

#: Runs that a piece of a conversation holds at most.
PIECE_RUNS = 50_000

Costs = tuple[float, ...]


def _edits(symbol: str, state: int) -> Iterator[tuple[str, float, int]]:
    """The edits (initial, cost, next state) that settle a row with ``symbol``, in the order of their initials.

    A symbol is the role's initial and ``x`` (has to go), ``t`` (truncated) or ``.`` (sound).
    """
    role, fault = symbol
    yield "D", DELETE, state
    if fault != "x":
        extra = TRUNCATED if fault == "t" else 0
        if state in KEPT[role]:
            yield "K", extra, KEPT[role][state]
        yield "R", REROLE + extra, NEXT[state]


@lru_cache(None)
def _power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least cost from each state to each other over ``2 ** exponent`` rows with ``symbol``, with turns inserted before them."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(half[a][b] + half[b][c] for b in STATES) for c in STATES) for a in STATES)
    costs = [[INFINITE] * len(STATES) for _ in STATES]
    for start in STATES:
        state, paid = start, 0
        for _ in STATES:
            for _, cost, after in _edits(symbol, state):
                costs[start][after] = min(costs[start][after], paid + cost)
            state, paid = NEXT[state], paid + INSERT
    return tuple(map(tuple, costs))


def _before(symbol: str, count: int, after: Costs) -> Costs:
    """Least cost to the end from each state before ``count`` rows with ``symbol``, given those ``after`` them."""
    exponent = 0
    while count:
        if count & 1:
            power = _power(symbol, exponent)
            after = tuple([min([row[b] + after[b] for b in STATES]) for row in power])
        count, exponent = count >> 1, exponent + 1
    return after


def _unroll(symbol: str, count: int, state: int, after: Costs, audit: list[str]) -> int:
    """Add the edits for a run to ``audit``, the ASCII-least of the cheapest ones, and return the state after it."""
    if symbol[1] == "x":
        audit.append("D" * count)  # any insertion can wait until the rows that have to go are gone
        return state
    if count > 1:
        half = count // 2
        state = _unroll(symbol, half, state, _before(symbol, count - half, after), audit)
        return _unroll(symbol, count - half, state, after, audit)
    costs = _before(symbol, 1, after)
    while True:
        choices = {edit: (to, cost + after[to]) for edit, cost, to in _edits(symbol, state)}
        best = min((edit for edit, (_, cost) in choices.items() if cost == costs[state]), default="I")
        if best != "D" and INSERT + costs[NEXT[state]] == costs[state]:
            best = "I"
        audit.append(best)
        if best != "I":
            return choices[best][0]
        state = NEXT[state]


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """The least cost that repairs a conversation and the initials of its edits; of equal costs, the ASCII-least initials."""
    after = [CLOSING]
    for symbol, count in reversed(runs):
        after.append(_before(symbol, count, after[-1]))
    cost, state, audit = int(after.pop()[EMPTY]), EMPTY, []
    for symbol, count in runs:
        state = _unroll(symbol, count, state, after.pop(), audit)
    return cost, "".join(audit) + "I" * (CLOSING[state] // INSERT)


def illegal_neighbours(runs: list[tuple[str, int]]) -> int:
    """Neighbouring rows whose roles may not follow each other."""
    return sum(count - 1 for _, count in runs) + sum(a[0] + b[0] not in LEGAL for (a, _), (b, _) in zip(runs, runs[1:]))


def _plain(turns: DataFrame) -> DataFrame:
    """The turns with a space for null roles and texts, and a digest of the text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.unhex(F.md5(text)).alias("text_id"))


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_id")]


def _symbols(turns: DataFrame) -> DataFrame:
    """Each different row of a conversation with the number of its copies and the symbol of the first.

    A row is the first with its role and text if no earlier turn has them, so
    two keyed aggregations find it, and no key gathers all rows of a text.
    """
    visible = F.btrim(F.col("text"), F.lit(SPACES))
    fault = F.when(visible == "", "blank").when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated").otherwise("none")
    keys = ["conv_id", "role", "text_id"]
    rows = _plain(turns).select(*keys, "turn", fault.alias("fault")).groupBy(*keys, "turn", "fault").count()
    firsts = rows.groupBy(*(F.col(k).alias(f"first_{k}") for k in keys)).agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first_turn"))
    same = [F.col(k).eqNullSafe(F.col(f"first_{k}")) for k in keys] + [F.col("turn").eqNullSafe(F.col("first_turn.turn"))]
    role = F.substring("role", 1, 1)
    return rows.join(firsts, same, "left").select(
        *rows.columns, F.col("first_turn").isNotNull().alias("is_first"),
        F.when(role.isin("s", "u", "a"), role).otherwise("-").alias("initial"))


def _runs(rows: DataFrame) -> DataFrame:
    """The runs of every conversation in pieces, each with its place.

    Rows are dealt out by ranges, so a conversation that holds most rows is spread over many tasks.
    """
    ranged = (rows.repartitionByRange(F.col("conv_id"), *_order()).sortWithinPartitions(F.col("conv_id"), *_order())
              .select("conv_id", F.monotonically_increasing_id().alias("place"), "initial", "fault", "is_first", "count"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, conversation, place, symbols, counts = [], None, None, [], []
        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("symbols", pa.string()), ("counts", pa.list_(pa.int64()))])
        for batch in batches:
            for conv_id, at, initial, fault, is_first, count in zip(*(c.to_pylist() for c in batch.columns)):
                if place is None or conv_id != conversation or len(symbols) >= PIECE_RUNS:
                    if place is not None:
                        done.append({"conv_id": conversation, "place": place, "symbols": "".join(symbols), "counts": counts})
                    conversation, place, symbols, counts = conv_id, at, [], []
                first = "x" if fault == "blank" or not is_first else "t" if fault == "truncated" else "."
                for symbol, n in ((initial + first, 1), (initial + "x", count - 1)):
                    if symbols and symbols[-1] == symbol:
                        counts[-1] += n
                    elif n:
                        symbols.append(symbol)
                        counts.append(n)
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if place is not None:
            done.append({"conv_id": conversation, "place": place, "symbols": "".join(symbols), "counts": counts})
            yield pa.RecordBatch.from_pylist(done, schema)

    return ranged.mapInArrow(pieces, "conv_id long, place long, symbols string, counts array<long>")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The faults, the cheapest edits and their cost for every conversation of ``turns`` (conv_id, turn, role, text).

    A row's first fault counts: ``blank`` text, ``duplicate`` (an earlier row
    has its role and text) or ``truncated`` (no full stop, exclamation or
    question mark at the end).  Blank and duplicate rows have to be deleted.
    ``gaps`` counts the turns missing between the first and the last, and
    ``illegal`` the neighbours whose roles may not follow each other.
    ``audit`` has an initial for each edit in order: Delete, Insert, Keep,
    Rerole.  Null roles and texts are a space, null turns come first, and null
    conversation ids are one conversation.  An empty table gives no rows.
    """
    rows = _symbols(turns)
    copies, first = F.col("count"), F.col("is_first")
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("fault") == "blank", copies).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("fault") != "blank", copies - first.cast("int")).otherwise(0)).alias("duplicate"),
        F.count_if((F.col("fault") == "truncated") & first).alias("truncated"))
    pieces = _runs(rows).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "symbols", "counts"))).alias("pieces"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conversation in batch.column("pieces"):
                runs = []
                for piece in conversation.as_py():
                    symbols = piece["symbols"]
                    runs += zip(map("".join, zip(symbols[::2], symbols[1::2])), piece["counts"])
                found.append((illegal_neighbours(runs), *cheapest_edits(runs)))
            illegal, cost, audit = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()),
                                              pa.array(audit, pa.string())], names=["conv_id", "illegal", "cost", "audit"])

    solved = pieces.mapInArrow(solve, "conv_id long, illegal long, cost long, audit string").withColumnRenamed("conv_id", "solved_id")
    return faults.join(solved, F.col("conv_id").eqNullSafe(F.col("solved_id"))).drop("solved_id")


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, edit, role, text) of every turn that remains; a row without an edit opens each conversation."""
    conversation, audit, at, state = None, "", 0, EMPTY

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while audit[at:at + 1] == "I":
            at, state = at + 1, NEXT[state]
            yield conversation, "I", NAMES[state], ""

    for batch in batches:
        for conv_id, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not is_turn:
                yield from inserted()
                conversation, audit, at, state = conv_id, text, 0, EMPTY
                yield conversation, None, None, None
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == "K":
                state = KEPT[role[0]][state]
                yield conversation, edit, role, text
            elif edit == "R":
                state = NEXT[state]
                yield conversation, edit, NAMES[state], text
    yield from inserted()


def _turns_by_audit(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every conversation's audit, followed by its turns in order."""
    audits = repairs.select("conv_id", F.lit(False).alias("is_turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                            F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("text_id"))
    rows = audits.unionByName(_plain(turns).withColumn("is_turn", F.lit(True)))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_order())
            .select("conv_id", "is_turn", "role", "text"))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits that :func:`repair_conversations` found, numbered by ``place`` within each conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edited, place = _edited(batches), 0
        while some := list(islice(edited, 1000)):
            rows = []
            for conv_id, edit, role, text in some:
                place = place + 1 if edit else -1
                if edit:
                    rows.append({"conv_id": conv_id, "place": place, "edit": edit, "role": role, "text": text})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))

    return _turns_by_audit(turns, repairs).mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, as lines of role, colon and text.

    The hash takes a conversation's turns one after the other, so they pass
    through one task.  They are sorted on disk and never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, lines = [], [], 0

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([d.hexdigest() for d in digests], pa.string())],
                                              names=["conv_id", "repaired_sha256"])

        for conv_id, edit, role, text in _edited(batches):
            if edit is None:
                if len(ids) == 10_000:
                    yield flushed()
                    ids, digests = [], []
                ids.append(conv_id)
                digests.append(hashlib.sha256())
                lines = 0
            else:
                digests[-1].update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        yield flushed()

    return _turns_by_audit(turns, repairs).mapInArrow(run, "conv_id long, repaired_sha256 string")
