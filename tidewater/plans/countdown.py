"""The countdown loop: decrement each start value until it is at most zero, the step running at
least once, and the per-round flow of rows through the loop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.iterate import iterate_rows
from ..operators.records import spread_for_cpu
from ..sources.tables import read_table

MAX_ROUNDS = 10_000


def count_down(starts: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``start_id``, ``start_value``, ``final_value``, ``steps`` for every start row."""
    done = iterate_rows(
        spread_for_cpu(starts.select("start_id", "value")),
        "value",
        step=lambda v: v - F.lit(1),
        keep_going=lambda v: v > F.lit(0),
        max_rounds=max_rounds,
    )
    return done.select("start_id", F.col("value").alias("start_value"), "final_value", "steps")


def iterate_until(spark: SparkSession, tables_dir: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Every start value counted down to at most zero; fails if any row needs more than ``max_rounds``."""
    return count_down(read_table(spark, tables_dir, "countdown_starts"), max_rounds)


def rounds_of(results: DataFrame) -> DataFrame:
    """Rows entering, leaving and fed back in each round, from each row's step count.

    A row that took ``n`` steps was present in rounds 1..n and left in round ``n``. The table has
    one row per round up to the longest run, which the round limit bounds.
    """
    leaving = results.groupBy(F.col("steps").cast("int").alias("round")).agg(F.count(F.lit(1)).alias("rows_out"))
    all_rounds = leaving.agg(F.max("round").alias("last")).select(F.explode(F.sequence(F.lit(1), F.col("last"))).alias("round"))
    per_round = all_rounds.join(F.broadcast(leaving), "round", "left").select(
        "round", F.coalesce("rows_out", F.lit(0).cast("bigint")).alias("rows_out")
    )
    this_or_later = Window.orderBy(F.col("round").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return per_round.select(
        "round",
        F.sum("rows_out").over(this_or_later).alias("rows_in"),
        "rows_out",
    ).select("round", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_fed_back"))


def countdown_rounds(spark: SparkSession, tables_dir: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Per round of the countdown loop: rows entering, leaving and fed back."""
    return rounds_of(iterate_until(spark, tables_dir, max_rounds))


# Closed form of the countdown: positive starts reach 0 in `value` steps, others take one step.
COUNTDOWN_SQL = """
SELECT start_id, value AS start_value, least(value - 1, 0)::BIGINT AS final_value, greatest(value, 1)::BIGINT AS steps
FROM countdown_starts
"""

# Rows in, out and fed back per round: a row leaves in round greatest(value, 1).
COUNTDOWN_ROUNDS_SQL = """
WITH l AS (SELECT greatest(value, 1) AS r FROM countdown_starts),
rounds AS (SELECT unnest(range(1, (SELECT max(r) FROM l) + 1)) AS round)
SELECT round::INTEGER AS round,
       (SELECT count(*) FROM l WHERE r >= round)::BIGINT AS rows_in,
       (SELECT count(*) FROM l WHERE r = round)::BIGINT AS rows_out,
       (SELECT count(*) FROM l WHERE r > round)::BIGINT AS rows_fed_back
FROM rounds
"""
