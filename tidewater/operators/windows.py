"""Tumbling and sliding windows over a time column, with built-in and user-supplied aggregates.

Sliding windows are computed from panes: a pane is one slide-long slice of time, every window
is ``size / slide`` consecutive panes, so each row is aggregated once into its pane and the
windows are made of pane results. That shuffles pane results instead of ``size / slide`` copies
of every row.

User functions come in three shapes:

* ``reduce_windows``: an associative, commutative combiner of two pandas series, applied to many
  pairs at once: inside the tasks that read the rows, then per pane, then per window. One value per
  task, key and pane crosses the network.
* ``fold_windows``: a seed and a step ``(acc, row) -> acc``; with a ``merge`` for partial
  accumulators it reduces one accumulator per row, otherwise it folds each window strictly in order.
* ``apply_to_windows``: a pandas function that sees every row of a window at once; rows are
  shuffled once to a coarse time range of their key and expanded into windows in the task,
  many windows share one call, and a window is never cut in two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timewin import MICROS_PER_MS, floor_to, sliding_offsets, window_bounds, window_start_us
from ..session import shuffle_partitions

WINDOW_START_US = "_window_start_us"
PANE_US = "_pane_us"


def tumbling_window_start(df: DataFrame, ts_col: str, size_ms: int) -> DataFrame:
    """Add ``_window_start_us``, the start of the tumbling window holding ``ts_col``."""
    return df.withColumn(WINDOW_START_US, window_start_us(ts_col, size_ms))


def with_window_bounds(df: DataFrame, size_ms: int, first: Sequence[str] = ()) -> DataFrame:
    """Replace ``_window_start_us`` by ``window_start``/``window_end`` timestamps, placed first."""
    start, end = window_bounds(WINDOW_START_US, size_ms)
    rest = [c for c in df.columns if c != WINDOW_START_US and c not in first]
    return df.select(start, end, *first, *rest)


def pane_start_us(ts_col: str, slide_ms: int) -> Column:
    return floor_to(F.unix_micros(F.col(ts_col)), slide_ms * MICROS_PER_MS)


def _window_starts_of_pane(pane_us: Column, size_ms: int, slide_ms: int) -> Column:
    return F.array(*[pane_us - F.lit(o * MICROS_PER_MS) for o in sliding_offsets(size_ms, slide_ms)])


def sliding_sum(
    df: DataFrame, key_cols: Sequence[str], ts_col: str, value_col: str, size_ms: int, slide_ms: int
) -> DataFrame:
    """Per window and key: ``value_sum`` (64-bit sum of non-null values, null if all are null)
    and ``rows`` (row count). Columns: window_start, window_end, keys..., value_sum, rows.

    The panes of a key are sorted by time within coarse time ranges, and each window is summed at the
    last pane it has. Tasks hold panes, never the windows, which can be ``size / slide`` times as many.
    Rows without a time share a window without bounds, where each counts ``size / slide`` times.
    """
    key_cols = list(key_cols)
    panes = df.groupBy(*key_cols, pane_start_us(ts_col, slide_ms).alias(PANE_US)).agg(
        F.sum(F.col(value_col).cast("bigint")).alias("_pane_sum"), F.count(F.lit(1)).alias("_pane_rows")
    )
    pane, start, range_us = F.col(PANE_US), F.col(WINDOW_START_US), _range_us(size_ms, slide_ms)
    offsets_us = [o * MICROS_PER_MS for o in sliding_offsets(size_ms, slide_ms)]
    in_time = Window.partitionBy(*key_cols, "_range").orderBy(PANE_US)

    def up_to_pane(column: str) -> Column:
        """The sums of ``column`` from the start of each window holding the pane."""
        return F.array(*[F.sum(column).over(in_time.rangeBetween(-o, 0)) for o in offsets_us])

    summed = panes.withColumn("_range", F.explode(_ranges_of_pane(pane, size_ms, slide_ms, range_us))).select(
        *key_cols,
        "_range",
        PANE_US,
        F.lead(PANE_US).over(in_time).alias("_next_pane"),
        up_to_pane("_pane_sum").alias("_sums"),
        up_to_pane("_pane_rows").alias("_row_counts"),
    )
    windows = summed.select("*", F.posexplode(_window_starts_of_pane(pane, size_ms, slide_ms)).alias("_nth", WINDOW_START_US))
    is_last_pane = F.col("_next_pane").isNull() | (F.col("_next_pane") >= start + F.lit(size_ms * MICROS_PER_MS))
    complete = F.when(start.isNull(), F.col("_nth") == 0).otherwise((_range_of(start, range_us) == F.col("_range")) & is_last_pane)
    times = F.when(start.isNull(), F.lit(len(offsets_us))).otherwise(F.lit(1))
    sums = [(F.col(c)[F.col("_nth")] * times).alias(name) for c, name in (("_sums", "value_sum"), ("_row_counts", "rows"))]
    return with_window_bounds(windows.where(complete).select(WINDOW_START_US, *key_cols, *sums), size_ms)


#: pandas types that hold integers beside nulls exactly; its default would be doubles.
EXACT_INTEGERS = {
    pa.int8(): pd.Int8Dtype(),
    pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
}


def arrow_schema(spark: SparkSession, schema: T.StructType | str) -> pa.Schema:
    """The Arrow form of ``schema``, as Spark exchanges it with Python."""
    return spark.createDataFrame([], schema).toArrow().schema


def combine_groups(frame: pd.DataFrame, group_cols: Sequence[str], value_col: str, combine: Callable[[pd.Series, pd.Series], pd.Series]) -> pd.DataFrame:
    """One row per group (a null is a group of its own) with its non-null values combined, or null if it has none.

    Neighbouring values of every group are combined in one call of ``combine``, and again until one is left.
    """
    group_cols = list(group_cols)
    groups = frame.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
    result = frame.loc[~pd.Series(groups, index=frame.index).duplicated(), [*group_cols, value_col]].reset_index(drop=True)
    known = np.flatnonzero(frame[value_col].notna().to_numpy())
    known = known[np.argsort(groups[known], kind="stable")]
    group, values = groups[known], frame[value_col].iloc[known].reset_index(drop=True)
    while len(group) and (group[1:] == group[:-1]).any():
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        right = np.flatnonzero(place % 2 == 1)
        combined = combine(values.iloc[right - 1].reset_index(drop=True), values.iloc[right].reset_index(drop=True))
        kept = place % 2 == 0
        at = np.cumsum(kept)[right - 1] - 1
        group, values = group[kept], values[kept].reset_index(drop=True)
        values.iloc[at] = np.asarray(combined, dtype=object) if values.dtype == object else pd.array(combined, dtype=values.dtype)
    result[value_col] = values.set_axis(group).reindex(range(len(result))).array
    return result


def combine_panes(
    df: DataFrame, key_cols: Sequence[str], ts_col: str, value_col: str, slide_ms: int, combine: Callable[[pd.Series, pd.Series], pd.Series], out_col: str
) -> DataFrame:
    """Keys, ``_pane_us`` and ``out_col``: the combined values of a pane, one or a few per input partition. No shuffle; batch or stream."""
    panes = df.select(*key_cols, pane_start_us(ts_col, slide_ms).alias(PANE_US), F.col(value_col).alias(out_col))
    groups, schema = [*key_cols, PANE_US], arrow_schema(df.sparkSession, panes.schema)

    def combined(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frame = pa.Table.from_batches(held).to_pandas(types_mapper=EXACT_INTEGERS.get)
        yield from pa.Table.from_pandas(combine_groups(frame, groups, out_col, combine), schema, preserve_index=False).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= _ROWS_AT_ONCE:
                yield from combined(held)
                held = []
        if held:
            yield from combined(held)

    return panes.mapInArrow(run, panes.schema)


#: Rows that a task combines at once before it hands on what they leave.
_ROWS_AT_ONCE = 500_000


def _range_us(size_ms: int, slide_ms: int, range_ms: int | None = None) -> int:
    """Length of the coarse time ranges that split a key's windows, a multiple of the slide:
    ``range_ms`` when given, otherwise 60 s or 24 windows, whichever is longer."""
    length = (range_ms if range_ms else max(60_000, 24 * size_ms)) * MICROS_PER_MS
    slide_us = slide_ms * MICROS_PER_MS
    return max(slide_us, length + (-length) % slide_us)


def _range_of(start_us: Column, range_us: int) -> Column:
    """Number of the coarse time range that holds a window start."""
    return F.floor(start_us / F.lit(range_us)).cast("bigint")


def _ranges_of_pane(pane_us: Column, size_ms: int, slide_ms: int, range_us: int) -> Column:
    """The coarse time ranges that the windows holding a pane start in."""
    return F.array_distinct(F.array(*[_range_of(pane_us - F.lit(o * MICROS_PER_MS), range_us) for o in sliding_offsets(size_ms, slide_ms)]))


def reduce_windows(
    df: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    value_col: str,
    size_ms: int,
    slide_ms: int,
    combine: Callable[[pd.Series, pd.Series], pd.Series],
    out_col: str = "value",
    range_ms: int | None = None,
) -> DataFrame:
    """Combine each sliding window's non-null values pairwise with ``combine``.

    ``combine`` gets two series of equal length and combines them element by element (``lambda a, b: a + b``,
    ``np.maximum``); it must be associative and commutative. Tasks combine the values of a key and
    pane before the shuffle; what they leave is combined per window (see ``apply_to_windows``, also for ``range_ms``,
    here 60 s or 24 windows by default). Windows whose values are all null give null.
    """
    keys = list(key_cols)
    panes = combine_panes(df, keys, ts_col, value_col, slide_ms, combine, out_col)
    panes = panes.select(*keys, out_col, F.timestamp_micros(PANE_US).alias("_pane"))

    def finish(windows: pd.DataFrame) -> pd.DataFrame:
        return combine_groups(windows, [WINDOW_START_US, *keys], out_col, combine)

    schema = T.StructType([T.StructField(WINDOW_START_US, T.LongType()), *[panes.schema[c] for c in [*keys, out_col]]])
    range_ms = range_ms or max(60_000, 24 * size_ms)
    return with_window_bounds(apply_to_windows(panes, keys, "_pane", size_ms, slide_ms, finish, schema, [out_col], range_ms), size_ms)


def fold_windows(
    df: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    order_col: str,
    size_ms: int,
    row_cols: Sequence[str],
    seed: Column,
    step: Callable[[Column, Column], Column],
    merge: Callable[[pd.Series, pd.Series], pd.Series] | None = None,
    out_col: str = "folded",
) -> DataFrame:
    """Fold each tumbling window's rows from ``seed`` with ``step``.

    ``step(acc, row)`` receives the accumulator and a struct of ``row_cols``. With ``merge``, a combiner of
    two series of accumulators as in ``reduce_windows``, every row is folded by itself from ``seed`` and the
    accumulators are merged, in the tasks that read the rows and then per window, so a busy key never
    gathers into one list. The fold must then give the same result for any split of the rows:
    ``merge(fold(xs), fold(ys)) == fold(zs)`` whenever ``xs`` and ``ys`` partition ``zs`` (sums, counts,
    minima and maxima, and other commutative monoids). Without ``merge``, a window's rows are folded
    strictly in ``order_col`` order in one list, which suits any step but windows of bounded size only.
    """
    key_cols = list(key_cols)
    if merge is not None:
        alone = df.select(*key_cols, ts_col, step(seed, F.struct(*row_cols)).alias(out_col))
        return reduce_windows(alone, key_cols, ts_col, out_col, size_ms, size_ms, merge, out_col)
    row = F.struct(F.col(order_col).alias("_order"), *[F.col(c) for c in row_cols])
    rows = df.groupBy(window_start_us(ts_col, size_ms).alias(WINDOW_START_US), *key_cols).agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    return with_window_bounds(rows.select(WINDOW_START_US, *key_cols, F.aggregate("_rows", seed, step).alias(out_col)), size_ms)


_FAR = 2**62

def _expand_to_windows(
    frame: pd.DataFrame, lo: np.ndarray, hi: np.ndarray, out_cols: list[str], n: int, slide_us: int, range_us: int
) -> pd.DataFrame:
    """Each row once per window holding it whose start lies in ``[lo, hi)`` and in the row's range."""
    ts = frame["_ts_us"].to_numpy(dtype=np.int64)
    pane = ts - np.mod(ts, slide_us)
    starts = pane[:, None] - (np.arange(n, dtype=np.int64) * slide_us)[None, :]
    range_lo = frame["_range"].to_numpy(dtype=np.int64) * range_us
    low = np.maximum(lo, range_lo)[:, None]
    high = np.minimum(hi, range_lo + range_us)[:, None]
    rows, k = np.nonzero((starts >= low) & (starts < high))
    out = frame.iloc[rows][out_cols].reset_index(drop=True)
    out.insert(0, WINDOW_START_US, starts[rows, k])
    return out


def _group_starts(frame: pd.DataFrame, group_cols: list[str]) -> np.ndarray:
    """Positions where a new group begins in rows sorted by ``group_cols`` (nulls equal nulls)."""
    change = np.zeros(len(frame), dtype=bool)
    if len(frame):
        change[0] = True
    for column in group_cols:
        values = frame[column]
        a, b = values.iloc[1:].reset_index(drop=True), values.iloc[:-1].reset_index(drop=True)
        same = (a == b).fillna(False).astype(bool) | (a.isna() & b.isna())
        change[1:] |= ~same.to_numpy(dtype=bool)
    return np.flatnonzero(change)


def stream_windows(
    batches: Iterator[pd.DataFrame],
    group_cols: list[str],
    out_cols: list[str],
    size_us: int,
    slide_us: int,
    range_us: int,
) -> Iterator[pd.DataFrame]:
    """Turn rows sorted by (key, range, time) into frames of complete windows.

    Every group that ends inside a batch has all its windows emitted at once; only the last
    group of a batch may continue, so it keeps the rows that can still fall in an unfinished
    window, and the windows that are already complete are emitted. Memory stays about one batch
    plus one window of rows, however many rows a key has.
    """
    n = size_us // slide_us
    carry: pd.DataFrame | None = None
    next_start = -_FAR
    for batch in batches:
        if batch.empty:
            continue
        frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
        starts = _group_starts(frame, group_cols)
        last = int(starts[-1])
        lo = np.full(len(frame), -_FAR, dtype=np.int64)
        carried = 0 if carry is None else len(carry)
        if carried:
            first_group_end = int(starts[1]) if len(starts) > 1 else len(frame)
            lo[:first_group_end] = next_start
        done = frame.iloc[:last]
        if len(done):
            out = _expand_to_windows(done, lo[:last], np.full(last, _FAR, dtype=np.int64), out_cols, n, slide_us, range_us)
            if len(out):
                yield out
        open_rows = frame.iloc[last:].reset_index(drop=True)
        newest = int(open_rows["_ts_us"].iloc[-1])
        complete_below = newest - size_us + 1
        out = _expand_to_windows(
            open_rows, lo[last:], np.full(len(open_rows), complete_below, dtype=np.int64), out_cols, n, slide_us, range_us
        )
        if len(out):
            yield out
        next_start = max(int(lo[last]), complete_below - np.mod(complete_below, slide_us) + (slide_us if np.mod(complete_below, slide_us) else 0))
        carry = open_rows[open_rows["_ts_us"] >= next_start].reset_index(drop=True)
        if carry.empty:
            carry = open_rows.iloc[-1:].reset_index(drop=True)
    if carry is not None and len(carry):
        lo = np.full(len(carry), next_start, dtype=np.int64)
        out = _expand_to_windows(carry, lo, np.full(len(carry), _FAR, dtype=np.int64), out_cols, n, slide_us, range_us)
        if len(out):
            yield out


def apply_to_windows(
    df: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    size_ms: int,
    slide_ms: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    columns: Sequence[str] | None = None,
    range_ms: int | None = None,
) -> DataFrame:
    """Run ``fn`` over the rows of every sliding window and key, each window whole in one call.

    ``fn`` receives a pandas frame with ``_window_start_us`` (epoch microseconds), the key columns
    and ``columns`` (default: all other columns), holding all rows of one or more complete
    windows, and returns result rows matching ``schema``. Integers arrive in pandas' nullable
    types, so that large values stay exact beside nulls; timestamps carry their time zone.

    Rows are shuffled once, to their key and a coarse time range (``range_ms``, by default 10 s or
    four windows), plus a copy for each earlier range one of their windows starts in. Ranges are
    sorted by time and streamed through the tasks, which expand rows into their windows in numpy
    and pass complete windows to ``fn`` in bulk.
    """
    key_cols = list(key_cols)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in key_cols and c != ts_col]
    size_us, slide_us = size_ms * MICROS_PER_MS, slide_ms * MICROS_PER_MS
    range_us = _range_us(size_ms, slide_ms, range_ms or max(10_000, 4 * size_ms))
    ranges = _ranges_of_pane(pane_start_us(ts_col, slide_ms), size_ms, slide_ms, range_us)
    values = [c for c in columns if c not in key_cols]
    prepared = df.select(
        *key_cols, *values, F.unix_micros(F.col(ts_col)).alias("_ts_us"), F.explode(ranges).alias("_range")
    )
    group_cols = [*key_cols, "_range"]
    # With a given number, Spark does not merge partitions by their compressed size, which says little about the rows to sort.
    partitions = shuffle_partitions(df.sparkSession)
    arranged = prepared.repartition(partitions, *group_cols).sortWithinPartitions(*group_cols, "_ts_us")
    out_cols = [*key_cols, *values]
    result_schema = arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (batch.to_pandas(types_mapper=EXACT_INTEGERS.get) for batch in batches)
        for frame in stream_windows(frames, group_cols, out_cols, size_us, slide_us, range_us):
            result = fn(frame)
            if result is not None and len(result):
                yield from pa.Table.from_pandas(result, result_schema, preserve_index=False).to_batches()

    return arranged.mapInArrow(run, schema)
