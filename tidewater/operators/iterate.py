"""Bounded loops over a table: steps within a row until a condition fails, and steps over the whole table
until nothing changes (``iterate_table``).

Each pass advances every remaining row by a run of steps inside one projection (a higher-order
``aggregate`` over a fixed-length sequence), sets aside rows whose condition failed, and feeds
the rest back. The run length doubles from pass to pass, so a loop of ``n`` rounds takes about
``log2(n / first_pass_steps)`` passes while rows that stop early waste little work. The fed-back rows are checkpointed to the session's checkpoint
folder, so lineage stays short and a lost executor recomputes one pass, not the whole loop. The
loop stops after ``max_rounds`` steps and fails if rows remain, instead of returning rows that
are still in progress.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


class RoundLimitExceeded(RuntimeError):
    """Rows were still being fed back when the round limit was reached."""


def iterate_rows(
    df: DataFrame,
    value_col: str,
    step: Callable[[Column], Column],
    keep_going: Callable[[Column], Column],
    max_rounds: int,
    first_pass_steps: int = 256,
    out_col: str = "final_value",
    steps_col: str = "steps",
) -> DataFrame:
    """Apply ``v = step(v)`` to each row at least once, repeating while ``keep_going(v)`` holds.

    Adds ``out_col`` (the value when the row stopped) and ``steps_col`` (the number of steps it
    took, which is also the round it left in). A null condition stops the row.
    """
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    checkpoint_dir(df.sparkSession)
    columns = df.columns
    state = df.withColumn("_loop", F.struct(F.col(value_col).alias("v"), F.lit(0).cast("bigint").alias("n"), F.lit(False).alias("done")))

    def advance(acc: Column, _i: Column) -> Column:
        nxt = step(acc["v"])
        return F.when(acc["done"], acc).otherwise(
            F.struct(nxt.alias("v"), (acc["n"] + F.lit(1)).alias("n"), (~F.coalesce(keep_going(nxt), F.lit(False))).alias("done"))
        )

    finished: list[DataFrame] = []
    rounds, run = 0, max(1, first_pass_steps)
    while rounds < max_rounds:
        k = min(run, max_rounds - rounds)
        run *= 2
        advanced = state.withColumn("_loop", F.aggregate(F.sequence(F.lit(1), F.lit(k)), F.col("_loop"), advance)).checkpoint()
        rounds += k
        finished.append(advanced.where(F.col("_loop")["done"]))
        state = advanced.where(~F.col("_loop")["done"])
        if state.isEmpty():
            break
    else:
        if not state.isEmpty():
            raise RoundLimitExceeded(f"rows still fed back after {max_rounds} rounds")
    done = reduce(DataFrame.unionAll, finished)
    return done.select(*columns, F.col("_loop")["v"].alias(out_col), F.col("_loop")["n"].alias(steps_col))


def iterate_table(state: DataFrame, step: Callable[[DataFrame], DataFrame], max_rounds: int) -> DataFrame:
    """Replace the whole table by ``step(table)``, which may join and group, until no row changes.

    ``step`` returns the table's columns and a boolean ``changed``. Every round is checkpointed. Fails if rows
    still change in round ``max_rounds``, instead of returning values that have not settled.
    """
    checkpoint_dir(state.sparkSession)
    for _ in range(max_rounds):
        stepped = step(state).checkpoint()
        state = stepped.drop("changed")
        if stepped.where("changed").isEmpty():
            return state
    raise RoundLimitExceeded(f"the table still changed after {max_rounds} rounds")
