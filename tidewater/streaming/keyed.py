"""Stateful stream operators for any key: running totals, and windows with user functions.

They keep typed state per key through Spark's state processors, which need
``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider (``ROCKSDB``) and a
checkpoint that was started with it. State and results continue after a restart.

Windows are emitted once, when the watermark passes their end: the largest time slice seen so far minus
``delay_ms``. A row that comes later still counts in those of its windows that are open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from ..functions.timewin import MICROS_PER_MS
from ..operators.windows import (
    EXACT_INTEGERS,
    PANE_US,
    WINDOW_START_US,
    arrow_schema,
    combine_groups,
    combine_panes,
    pane_start_us,
    with_window_bounds,
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fields(df: DataFrame, names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, df.schema[n].dataType) for n in names])


class _RunningTotal(StatefulProcessor):
    def __init__(self, order: list[str], value: str, names: list[str]) -> None:
        self.order, self.value, self.names = order, value, names

    def init(self, handle) -> None:
        self.total = handle.getValueState("total", "total long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        total = self.total.get()[0] if self.total.exists() else 0
        for row in sorted(rows, key=lambda r: tuple((r[c] is not None, r[c]) for c in self.order)):
            total += row[self.value] or 0
            yield Row(**{n: row[n] for n in self.names}, total=total)
        self.total.update((total,))

    def close(self) -> None:
        pass


def running_total_stream(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], value_col: str, out_col: str = "running_total"
) -> DataFrame:
    """Key, order and value columns of every row, with the 64-bit sum of its key's values up to it.

    Within a micro-batch rows count in the order of ``order_cols``, nulls first; later batches carry on from the
    total kept per key. Null keys form one group and null values add nothing. The rows that one key has in one
    micro-batch are sorted in memory, so bound the batches (``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``).
    """
    names = list(dict.fromkeys([*key_cols, *order_cols, value_col]))
    schema = _fields(rows, names).add("total", T.LongType())
    totals = rows.select(*names).groupBy(*key_cols).transformWithState(_RunningTotal(list(order_cols), value_col, names), schema, "Append", "None")
    return totals.withColumnRenamed("total", out_col)


class _OpenWindows(StatefulProcessor):
    """What a key has in windows that are still open. ``finish`` turns complete windows into result rows."""

    def __init__(self, rows: DataFrame, names: list[str], size_ms: int, slide_ms: int, finish: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType) -> None:
        self.fields = _fields(rows, names)
        self.kept, self.result = (arrow_schema(rows.sparkSession, s) for s in (self.fields, schema))
        self.size_ms, self.slide_ms, self.finish = size_ms, slide_ms, finish

    def init(self, handle) -> None:
        self.handle = handle
        self.rows = handle.getListState("rows", self.fields)
        self.closed = handle.getValueState("closed", "until long")

    def add(self, rows: Iterator[Row]) -> list[int]:
        """Keep the rows; returns the starts of their panes."""
        new = [tuple(row[name] for name in self.kept.names) for row in rows]
        self.rows.appendList(new)
        return [row[0] for row in new]

    def load(self) -> list[tuple]:
        return [tuple(row) for row in self.rows.get()]

    def keep(self, rows: list[tuple], _closed: list[tuple]) -> None:
        if rows:
            self.rows.put(rows)
        else:
            self.rows.clear()

    def _closed_until(self) -> int:
        return self.closed.get()[0] if self.closed.exists() else -(2**62)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        panes = self.add(rows)
        first_open = self._closed_until() + self.slide_ms
        self.handle.registerTimer(max(min(panes) // MICROS_PER_MS + self.slide_ms, first_open))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        """Emit every window that the watermark has passed and that was not emitted before."""
        before, now = self._closed_until(), timerValues.getCurrentWatermarkInMs()
        now -= now % self.slide_ms
        if now <= before:
            return
        rows = self.load()
        later = [row for row in rows if row[0] // MICROS_PER_MS + self.size_ms > now]
        self.keep(later, rows)
        if rows:
            self.closed.update((now,))
            pending = [max(row[0] // MICROS_PER_MS + self.slide_ms, now + self.slide_ms) for row in later]
            self.handle.registerTimer(min(pending, default=now + self.size_ms))
            yield from self._emit(key, rows, before, now)
        else:  # no row that may still come reaches back to the windows emitted last
            self.closed.clear()

    def _emit(self, key: tuple, rows: list[tuple], before: int, now: int) -> Iterator[Row]:
        frame = pa.Table.from_pylist([dict(zip(self.kept.names, row)) for row in rows], self.kept).to_pandas(types_mapper=EXACT_INTEGERS.get)
        pane = frame[PANE_US].to_numpy(np.int64)
        starts = pane[:, None] - np.arange(0, self.size_ms, self.slide_ms)[None, :] * MICROS_PER_MS
        ends = starts // MICROS_PER_MS + self.size_ms
        row, window = np.nonzero((ends > before) & (ends <= now))
        if not len(row):
            return
        windows = frame.iloc[row].reset_index(drop=True)
        windows[WINDOW_START_US] = starts[row, window]
        result = self.finish(windows)
        for found in pa.Table.from_pandas(result, self.result, preserve_index=False).to_pylist():
            yield Row(**found)

    def close(self) -> None:
        pass


class _OpenPanes(_OpenWindows):
    """One combined value per pane instead of rows."""

    combine: Callable[[Any, Any], Any]

    def init(self, handle) -> None:
        self.handle = handle
        self.panes = handle.getMapState("panes", T.StructType(self.fields[:1]), T.StructType(self.fields[1:]))
        self.closed = handle.getValueState("closed", "until long")

    def add(self, rows: Iterator[Row]) -> list[int]:
        value, new = self.kept.names[-1], {}
        for row in rows:
            new.setdefault(row[PANE_US], []).append(tuple(row[name] for name in self.kept.names))
        for pane, partials in new.items():
            if self.panes.containsKey((pane,)):
                partials.append((pane, *self.panes.getValue((pane,))))
            if len(partials) > 1:
                table = pa.Table.from_pylist([dict(zip(self.kept.names, p)) for p in partials], self.kept)
                combined = combine_groups(table.to_pandas(types_mapper=EXACT_INTEGERS.get), self.kept.names[:-1], value, self.combine)
                partials = [tuple(r.values()) for r in pa.Table.from_pandas(combined, self.kept, preserve_index=False).to_pylist()]
            self.panes.updateValue((pane,), partials[0][1:])
        return list(new)

    def load(self) -> list[tuple]:
        return [(*pane, *value) for pane, value in self.panes.iterator()]

    def keep(self, rows: list[tuple], before: list[tuple]) -> None:
        for pane in {row[0] for row in before} - {row[0] for row in rows}:
            self.panes.removeKey((pane,))


def _until_closed(rows: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    """A watermark on the end of a row's last window, so that a row is late only when all its windows are closed."""
    until = F.timestamp_micros(F.col(PANE_US) + F.lit(size_ms * MICROS_PER_MS)).alias("_until")
    return rows.select("*", until).withWatermark("_until", f"{size_ms + delay_ms} milliseconds")


def apply_to_windows_stream(
    rows: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    size_ms: int,
    slide_ms: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType,
    columns: Sequence[str],
    delay_ms: int = 10_000,
) -> DataFrame:
    """``operators.windows.apply_to_windows`` over a stream: ``fn`` gets all rows of complete windows, in append mode."""
    columns = [c for c in columns if c not in key_cols]
    panes = rows.select(*key_cols, *columns, pane_start_us(ts_col, slide_ms).alias(PANE_US))
    processor = _OpenWindows(panes, [PANE_US, *key_cols, *columns], size_ms, slide_ms, fn, schema)
    return _until_closed(panes, size_ms, delay_ms).groupBy(*key_cols).transformWithState(processor, schema, "Append", "EventTime")


def reduce_windows_stream(
    rows: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    value_col: str,
    size_ms: int,
    slide_ms: int,
    combine: Callable[[pd.Series, pd.Series], pd.Series],
    out_col: str = "value",
    delay_ms: int = 10_000,
) -> DataFrame:
    """``operators.windows.reduce_windows`` over a stream, in append mode.

    Tasks combine the values of a key and pane before the shuffle; state holds one value per open pane.
    """
    keys = list(key_cols)
    panes = combine_panes(rows, keys, ts_col, value_col, slide_ms, combine, out_col)
    schema = _fields(panes, [*keys, out_col]).add(WINDOW_START_US, T.LongType())

    def finish(windows: pd.DataFrame) -> pd.DataFrame:
        return combine_groups(windows, [WINDOW_START_US, *keys], out_col, combine)

    processor = _OpenPanes(panes, [PANE_US, *keys, out_col], size_ms, slide_ms, finish, schema)
    processor.combine = combine
    closed = _until_closed(panes, size_ms, delay_ms).groupBy(*keys).transformWithState(processor, schema, "Append", "EventTime")
    return with_window_bounds(closed, size_ms, keys)


def fold_windows_stream(
    rows: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    size_ms: int,
    seed: Any,
    step: Callable[[Any, Any], Any],
    out_type: T.DataType,
    out_col: str = "folded",
    delay_ms: int = 10_000,
) -> DataFrame:
    """Fold each tumbling window from ``seed`` with ``step(accumulator, row)``, strictly in the order of ``order_cols``.

    Rows wait in the key's state until their window is complete, so the order in which they arrive does not matter.
    ``row`` has the order and value columns as attributes.
    """
    keys, columns = list(key_cols), list(dict.fromkeys([*order_cols, *value_cols]))

    def fold(windows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for start, window in windows.groupby(WINDOW_START_US):
            result = seed
            for row in window.sort_values(list(order_cols), na_position="first", kind="stable").itertuples(index=False):
                result = step(result, row)
            found.append((*window[keys].iloc[0], start, result))
        return pd.DataFrame(found, columns=[*keys, WINDOW_START_US, out_col])

    schema = _fields(rows, keys).add(WINDOW_START_US, T.LongType()).add(out_col, out_type)
    folded = apply_to_windows_stream(rows, keys, ts_col, size_ms, size_ms, fold, schema, columns, delay_ms)
    return with_window_bounds(folded, size_ms, keys)
