"""Structure repair of conversations for chat training.

A sound conversation has an optional system turn, then user and assistant turns that alternate and end
with the assistant, none of them blank, repeated or cut off. Edits lead there: keep a turn (free), give it
the role that is due (1), delete it (2), or insert an empty turn (5). Turns that are cut off cost 5 when they
stay; blank and repeated turns must go. The cheapest edits are taken, and of equally cheap ones those
whose initials ``D I K R`` come first in the alphabet.

They are found by iterative-deepening A*: a depth-first search that tries edits in alphabetical order under
a cost bound that grows by one until a path is accepted, which is then the answer. States that failed
are remembered with what was left to spend. Conversations are searched in stretches of 16 turns, each for
every role that may come before and after it, so that time grows with their length, not its square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_STRETCH = 16


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits that are open after ``state``, in alphabetical order: initial, cost, turns used up, state after it.

    ``turn``: initial of the role (``o`` for others), upper case if the turn is cut off; ``x`` if it must go; empty at the end.
    """
    due = _ASSISTANT if state == _USER else _USER
    if turn:
        yield "D", 2, 1, state
    yield "I", 5, 0, due
    if turn and turn != "x":
        extra, role = 5 * turn.isupper(), turn.lower()
        if role == "s" and state == _START:
            yield "K", extra, 1, _SYSTEM
        elif role == _NAMES[due][0]:
            yield "K", extra, 1, due
        yield "R", extra + 1, 1, due


def _search(turns: str, start: int, goals: tuple[int, ...], last: bool) -> tuple[int, str] | None:
    """Cheapest edits of a stretch that lead from ``start`` to one of ``goals``; only the last stretch may end with insertions."""
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + 2 * (turn == "x" or turn.isupper()))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def walk(at: int, state: int, left: int) -> str | None:
        if at == len(turns) and (state in goals or not last):
            return "" if state in goals else None
        if failed.get((at, state), -1) >= left:
            return None
        for initial, cost, used, after in _edits(turns[at : at + 1], state):
            if cost + least[at + used] <= left and (rest := walk(at + used, after, left - cost)) is not None:
                return initial + rest
        failed[at, state] = left
        return None

    for bound in range(least[0], 2 * len(turns) + 16):
        if (found := walk(0, start, bound)) is not None:
            return bound, found
    return None


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the edits that repair a conversation, given one letter per turn (see ``_edits``)."""
    best = {_START: (0, "")}
    for at in range(0, max(1, len(turns)), _STRETCH):
        stretch, last = turns[at : at + _STRETCH], at + _STRETCH >= len(turns)
        found: dict[int, tuple[int, str]] = {}
        for goals in [(_START, _ASSISTANT)] if last else [(s,) for s in range(4)]:
            ways = [(start, way) for start in best if (way := _search(stretch, start, goals, last))]
            if ways:
                found[goals[-1]] = min((best[start][0] + cost, best[start][1] + edits) for start, (cost, edits) in ways)
        # One inserted turn leads from "after the assistant" to all that can follow another state.
        ceiling = found[_ASSISTANT][0] + 5 if _ASSISTANT in found else float("inf")
        best = {state: way for state, way in found.items() if way[0] <= ceiling}
    return best[_ASSISTANT]


def _applied(turns: str) -> list[tuple[int, str, int, str | None]]:
    """Per edit its place, initial, the number of the turn it is about or follows, and the role it gives."""
    state, nth, rows = _START, 0, []
    for place, initial in enumerate(cheapest_edits(turns)[1]):
        used, after = next((used, after) for name, _, used, after in _edits(turns[nth : nth + 1], state) if name == initial)
        rows.append((place, initial, nth + used, _NAMES[after] if initial in "IR" else None))
        state, nth = after, nth + used
    return rows


def diagnose(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn as ``conv, turn, nth, role, text, before, fault``.

    Turns are numbered (``nth``, from 1) by ``turn_col``, nulls first, then by role and text; ``before`` is the role of the
    turn before. ``fault`` is the first that applies: ``blank``, ``duplicate`` (role and text of an earlier turn), ``truncated``
    (does not end with ``.``, ``!`` or ``?``), else null. Null roles and texts count as empty. Turns without a
    conversation are left out.
    """
    checkpoint_dir(turns.sparkSession)
    named = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    named = named.where("conv is not null").repartition("conv")
    named = named.select("*", F.row_number().over(order).alias("nth"), F.lag("role").over(order).alias("before"))
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("nth")) > 1
    end = F.right(F.rtrim(F.translate("text", "\t\n\x0b\f\r", " " * 5)), F.lit(1))
    fault = F.when(end == "", "blank").when(seen, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return named.withColumn("fault", fault).checkpoint()


def repair(diagnosed: DataFrame) -> DataFrame:
    """The edits that repair each diagnosed conversation, in order: ``conv, place, edit, cost, turn, role, text``.

    ``edit`` is K, R, D or I. The rows that are not D make up the repaired conversation, with the roles and texts it has then.
    """
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    letters = F.array_sort(F.collect_list(F.struct("nth", letter.alias("letter"))))
    short = diagnosed.groupBy("conv").agg(F.array_join(F.transform(letters, lambda t: t["letter"]), "").alias("turns"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        applied = lru_cache(maxsize=10_000)(_applied)  # most conversations have few turns and look alike
        for batch in batches:
            rows = [(conv, *edit) for conv, turns in zip(batch["conv"], batch["turns"]) for edit in applied(turns)]
            yield pd.DataFrame(rows, columns=["conv", "place", "edit", "nth", "given"])

    conv = diagnosed.schema["conv"].dataType.simpleString()
    edits = short.mapInPandas(search, f"conv {conv}, place int, edit string, nth int, given string")
    old = diagnosed.select("conv", "nth", "turn", "role", "text", (F.col("fault") == "truncated").alias("cut"))
    both, inserted = edits.join(old, ["conv", "nth"], "left"), F.col("edit") == "I"
    price = F.when(inserted, 5).when(F.col("edit") == "D", 2).otherwise((F.col("edit") == "R").cast("int") + F.when(F.col("cut"), 5).otherwise(0))
    text = F.when(inserted, "").otherwise(F.col("text"))
    turn = F.when(~inserted, F.col("turn"))
    return both.select("conv", "place", "edit", price.alias("cost"), turn.alias("turn"), F.coalesce("given", "role").alias("role"), text.alias("text"))


def summarise(repaired: DataFrame) -> DataFrame:
    """Per conversation ``cost``, ``audit`` (the edits' initials) and ``sha256`` of the repaired ``role:text`` lines.

    Turns are read one after the other, so that no conversation is held in memory.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, cost, audit, lines, sha = None, 0, [], 0, hashlib.sha256()
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.conv != conv:
                    if conv is not None:
                        done.append((conv, cost, "".join(audit), sha.hexdigest()))
                    conv, cost, audit, lines, sha = row.conv, 0, [], 0, hashlib.sha256()
                cost += row.cost
                audit.append(row.edit)
                if row.edit != "D":
                    sha.update(f"{chr(10) if lines else ''}{row.role}:{row.text}".encode())
                    lines += 1
            yield pd.DataFrame(done, columns=["conv", "cost", "audit", "sha256"])
        if conv is not None:
            yield pd.DataFrame([(conv, cost, "".join(audit), sha.hexdigest())], columns=["conv", "cost", "audit", "sha256"])

    ordered = repaired.repartition("conv").sortWithinPartitions("conv", "place")
    conv = repaired.schema["conv"].dataType.simpleString()
    return ordered.mapInPandas(digest, f"conv {conv}, cost long, audit string, sha256 string")


def count_faults(diagnosed: DataFrame) -> DataFrame:
    """Per conversation the numbers of ``blank``, ``duplicate`` and ``truncated`` turns, of ``illegal`` successions of roles, and of ``gaps`` in the turn numbers."""
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    pair = F.concat(F.left("before", F.lit(1)), F.left("role", F.lit(1)))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return diagnosed.groupBy("conv").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *faults, F.count_if(~pair.isin("su", "ua", "au")).alias("illegal")
    )
