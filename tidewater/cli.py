"""Run a job by name and write its result.

    python -m tidewater <job> <tables_dir> [<output_path>] [--format parquet|json|csv|noop|show]

With ``spark-submit`` the cluster's own settings apply; run directly, a local session is used.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import countdown, delays, edits, keyed, pagelog, relational, sales, text, ticks

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f.__name__: f
    for f in (
        text.normalised_tokens, text.space_tokens, text.whitespace_tokens, text.word_count,
        text.word_count_file_lines, text.word_count_report, text.word_count_verbatim,
        text.windowed_word_count, text.message_word_count, text.windowed_token_total,
        relational.word_frequency_sql, relational.word_frequency_having, relational.orders_union,
        edits.edit_event_ingest, edits.user_byte_change, edits.user_byte_change_messages,
        edits.channel_edit_late_rows, edits.channel_edit_count, edits.watermark_drop_count,
        edits.custom_window_fold, edits.bot_edit_share,
        pagelog.page_log_ingest, pagelog.page_log_rejects, pagelog.page_log_publish,
        pagelog.page_log_late_rows, pagelog.province_window_count, pagelog.province_running_count,
        pagelog.province_count_reconcile,
        ticks.tick_line_rejects, ticks.watermark_trace, ticks.tick_window_count,
        keyed.sliding_key_sum, keyed.window_apply_sum, keyed.custom_window_reduce,
        sales.running_total_per_record, sales.running_total_per_batch, sales.category_snapshot_rows,
        sales.category_sales_snapshot,
        countdown.iterate_until, countdown.countdown_rounds,
        delays.arrival_delay_profile,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tidewater",
        description="Run a tidewater job.",
        epilog="jobs: " + ", ".join(sorted(JOBS)),
    )
    parser.add_argument("job", choices=sorted(JOBS), metavar="job", help="name of the job (listed below)")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (not needed for show or noop)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "noop", "show"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tidewater-{args.job}")
    if not SparkSession.getActiveSession():
        builder = builder.config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.format == "show":
        result.show(50, truncate=False)
    elif args.format == "noop":
        result.write.format("noop").mode("overwrite").save()
    else:
        if not args.output:
            parser.error("an output path is required for this format")
        writer = result.write.mode(args.mode)
        writer = writer.option("header", "true") if args.format == "csv" else writer
        writer.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
