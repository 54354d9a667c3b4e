"""Jobs over the edit feed: landing edits once, net bytes per editor, edits per channel under an
event-time watermark, and the edits that watermark drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formats import pair_text
from ..functions.timewin import millis_to_timestamp, window_start_ms
from ..operators.iterate import iterate_table
from ..operators.lateness import DROPPED, count_per_event_window, label_late_records
from ..operators.records import distinct_records
from ..operators.windows import WINDOW_START_US, fold_windows, tumbling_window_start, with_window_bounds
from ..session import checkpoint_dir
from ..sources.tables import read_table

EDIT_KEY = ["edit_id"]
EDIT_ARRIVAL_ORDER = ["arrival_ts", "edit_id"]
EDIT_COLUMNS = [
    "edit_id", "ts_ms", "event_ts", "arrival_ts", "channel", "title", "user_name",
    "byte_diff", "summary", "diff_url", "is_minor", "is_bot", "is_new",
]


def land_edits(edits: DataFrame) -> DataFrame:
    """Each edit once, all columns unchanged, plus ``event_ts`` (the instant ``ts_ms``)."""
    return distinct_records(edits, EDIT_KEY).withColumn("event_ts", millis_to_timestamp("ts_ms")).select(*EDIT_COLUMNS)


def edit_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edit table as landed: one row per ``edit_id``."""
    return land_edits(read_table(spark, tables_dir, "edit_events"))


def distinct_edits(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Each edit once, with ``edit_id`` and ``columns`` (default all)."""
    return distinct_records(read_table(spark, tables_dir, "edit_events"), EDIT_KEY, columns)


def net_bytes_per_user(edits: DataFrame, size_ms: int = 5000) -> DataFrame:
    """``window_start``, ``window_end``, ``user_name``, ``bytes`` per tumbling window of arrival."""
    windowed = tumbling_window_start(edits, "arrival_ts", size_ms)
    sums = windowed.groupBy(WINDOW_START_US, "user_name").agg(
        F.coalesce(F.sum(F.col("byte_diff").cast("bigint")), F.lit(0).cast("bigint")).alias("bytes")
    )
    return with_window_bounds(sums, size_ms)


def user_byte_change(spark: SparkSession, tables_dir: str, size_ms: int = 5000) -> DataFrame:
    """Net bytes changed per editor in tumbling windows of edit arrival time."""
    return net_bytes_per_user(distinct_edits(spark, tables_dir, ["arrival_ts", "user_name", "byte_diff"]), size_ms)


def user_byte_change_messages(spark: SparkSession, tables_dir: str, size_ms: int = 5000) -> DataFrame:
    """Net bytes per editor and window as ``(user,bytes)`` text messages."""
    sums = user_byte_change(spark, tables_dir, size_ms)
    return sums.select("window_start", "window_end", "user_name", pair_text("user_name", "bytes").alias("message"))


def editor_sessions(spark: SparkSession, tables_dir: str, break_ms: int = 300_000) -> DataFrame:
    """Runs of each editor's edits (by edit time) without a break of more than ``break_ms``.

    No such break fits between two edits of one ``break_ms`` span of the clock, so edits are summed
    per editor and span first, and only these sums are put in order: a busy editor adds one row
    per span.
    """
    edits = distinct_edits(spark, tables_dir, ["ts_ms", "user_name", "channel", "title", "byte_diff"])
    edits = edits.withColumn("_span", window_start_ms("ts_ms", break_ms))
    pages = edits.groupBy("user_name", "_span", "channel", "title").agg(
        F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"), F.count("*").alias("n"), F.sum(F.col("byte_diff").cast("bigint")).alias("b")
    )
    spans = pages.groupBy("user_name", "_span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_name").orderBy("_span")
    # A difference beyond 64 bits is a break too, and so is the lack of an earlier edit.
    begins = F.coalesce(F.try_subtract("first", F.lag("last").over(in_order)) > break_ms, F.lit(True))
    spans = spans.withColumn("_start", F.when(begins, F.col("first")))
    spans = spans.select(F.col("user_name").alias("_user"), F.col("_span").alias("_of"), F.last("_start", True).over(in_order).alias("start_ms"))
    placed = pages.join(spans, F.col("user_name").eqNullSafe(F.col("_user")) & (F.col("_span") == F.col("_of")))
    # One row per page and session first, so that pages are counted without gathering them.
    placed = placed.groupBy("user_name", "start_ms", "channel", "title").agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("b").alias("b"))
    return placed.groupBy("user_name", "start_ms").agg(
        F.max("last").alias("end_ms"), F.sum("n").alias("edits"), F.count("*").alias("pages"), F.coalesce(F.sum("b"), F.lit(0)).alias("bytes")
    )


# Sessions of each editor, five minutes apart, in SQL.
EDITOR_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT edit_id, ts_ms, user_name, channel, title, byte_diff FROM edit_events),
g AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, edit_id) > 300000, true) AS begins FROM d),
s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_name ORDER BY ts_ms, edit_id) AS nth FROM g)
SELECT user_name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS edits, count(DISTINCT (channel, title)) AS pages,
       coalesce(sum(byte_diff), 0)::BIGINT AS bytes
FROM s GROUP BY user_name, nth
"""


def label_edit_lateness(edits: DataFrame, bound_ms: int = 3000, window_ms: int = 10_000, newest_ms: int | None = None) -> DataFrame:
    """Every distinct edit with the watermark it met on arrival and its late status; ``newest_ms``: the largest edit time before them."""
    return label_late_records(edits, EDIT_ARRIVAL_ORDER, "ts_ms", bound_ms, window_ms, newest_ms=newest_ms)


def channel_edit_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edit labelled on_time, late_kept or dropped under a 3 s bound and 10 s windows."""
    labelled = label_edit_lateness(distinct_edits(spark, tables_dir, ["arrival_ts", "channel", "ts_ms"]))
    return labelled.select("edit_id", "channel", "ts_ms", "watermark_ms", "status")


def channel_edit_count(spark: SparkSession, tables_dir: str, window_ms: int = 10_000) -> DataFrame:
    """Edits per channel in 10 s event-time windows; edits arriving after their window closed
    under the 3 s watermark are left out."""
    labelled = label_edit_lateness(distinct_edits(spark, tables_dir, ["arrival_ts", "channel", "ts_ms"]))
    return count_per_event_window(labelled, "channel", "ts_ms", window_ms, "edits")


def watermark_drop_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many edits the windowed channel count drops as too late: one row of
    ``edits`` (distinct edits), ``counted`` and ``dropped``."""
    labelled = label_edit_lateness(distinct_edits(spark, tables_dir, ["arrival_ts", "ts_ms"]))
    return labelled.agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(F.col("status") != F.lit(DROPPED)).alias("counted"),
        F.count_if(F.col("status") == F.lit(DROPPED)).alias("dropped"),
    )


def custom_window_fold(spark: SparkSession, tables_dir: str, size_ms: int = 5000) -> DataFrame:
    """Net bytes per editor and arrival window, folded edit by edit from a seed of 0.

    The step adds an edit's ``byte_diff`` (null adds nothing) to a 64-bit accumulator; partial
    folds from different partitions merge by addition. The result equals ``user_byte_change``.
    """
    edits = distinct_edits(spark, tables_dir, ["arrival_ts", "user_name", "byte_diff"])
    folded = fold_windows(
        edits,
        key_cols=["user_name"],
        ts_col="arrival_ts",
        order_col="edit_id",
        size_ms=size_ms,
        row_cols=["byte_diff"],
        seed=F.lit(0).cast("bigint"),
        step=lambda acc, row: acc + F.coalesce(row["byte_diff"].cast("bigint"), F.lit(0).cast("bigint")),
        merge=lambda a, b: a + b,
        out_col="bytes",
    )
    return folded.select("window_start", "window_end", "user_name", "bytes")


def top_pages(edits: DataFrame, size_ms: int = 600_000, most: int = 10) -> DataFrame:
    """Per tumbling window of arrival and channel, the ``most`` edited pages with their edits and named editors; ties by title."""
    pages = tumbling_window_start(edits, "arrival_ts", size_ms).groupBy(WINDOW_START_US, "channel", "title")
    counts = pages.agg(F.count(F.lit(1)).alias("edits"), F.count_distinct("user_name").alias("editors"))
    place = F.row_number().over(Window.partitionBy(WINDOW_START_US, "channel").orderBy(F.desc("edits"), "title"))
    ranked = counts.withColumn("rank", place).where(F.col("rank") <= most)
    return with_window_bounds(ranked.select(WINDOW_START_US, "channel", "rank", "title", "edits", "editors"), size_ms)


def most_edited_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most edited pages of each channel in every 10-minute window."""
    return top_pages(distinct_edits(spark, tables_dir, ["arrival_ts", "channel", "title", "user_name"]))


def editor_reverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per editor: edits, edits that the next editor of the page undid and how soon on average, and edits that undid another's.

    An edit undoes the one before it on its page (by edit time) if that is someone else's and its own summary has the word
    "revert" or "rv". Null names count as one editor.
    """
    edits = distinct_edits(spark, tables_dir, ["channel", "title", "user_name", "ts_ms", "summary"])
    says = F.coalesce(F.regexp_like("summary", F.lit(r"(?i)(?<![A-Za-z0-9_])(revert|rv)(?![A-Za-z0-9_])")), F.lit(False))
    edits = edits.select("edit_id", "channel", "title", "user_name", "ts_ms", says.alias("says"))
    page = Window.partitionBy("channel", "title").orderBy("ts_ms", "edit_id")

    def undoes(by: Column, of: Column, there: Column, says: Column) -> Column:
        return there.isNotNull() & ~by.eqNullSafe(of) & says

    last, following = (lambda c: F.lag(c).over(page)), (lambda c: F.lead(c).over(page))
    name = F.col("user_name")
    marked = edits.select(
        "user_name",
        undoes(name, last("user_name"), last("edit_id"), F.col("says")).alias("reverts"),
        undoes(following("user_name"), name, following("edit_id"), following("says")).alias("reverted"),
        (following("ts_ms") - F.col("ts_ms")).alias("ms"),
    )
    return marked.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if("reverted").alias("reverted"),
        F.count_if("reverts").alias("reverts"),
        F.avg(F.when(F.col("reverted"), F.col("ms"))).alias("mean_ms"),
    )


def _tightest(levels: DataFrame, key: str, level: str) -> DataFrame:
    """Per ``key`` the largest ``h`` for which at least h of its rows have a ``level`` of h or more."""
    counts = levels.groupBy(key, level).agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.partitionBy(key).orderBy(F.desc(level)))
    return counts.select(key, F.least(level, above).alias("h")).groupBy(key).agg(F.max("h").alias("h"))


def core_editors(spark: SparkSession, tables_dir: str, max_rounds: int = 200) -> DataFrame:
    """How deep each editor sits in the network of editors and the pages they edit.

    ``core`` is the largest k for which some set of editors and pages holds the editor and links each of its members
    to at least k others of it. It is found by rounds over the whole network: every editor starts with their number
    of pages; then each page takes the largest h for which h of its editors have at least h, and each editor the same
    from their pages, until nothing changes. Pages with a single editor always have 1, which every editor has
    anyway, so only shared pages take part in the rounds.
    """
    edits = distinct_edits(spark, tables_dir, ["channel", "title", "user_name"]).where("user_name is not null")
    checkpoint_dir(spark)
    pairs = edits.select("user_name", "channel", "title").distinct().checkpoint()
    pages = pairs.groupBy("channel", "title").agg(F.count(F.lit(1)).alias("editors")).where("editors > 1")
    pages = pages.select("channel", "title", F.monotonically_increasing_id().alias("page")).checkpoint()
    shared = pairs.join(pages, ["channel", "title"]).select("user_name", "page").checkpoint()
    degrees = pairs.groupBy("user_name").agg(F.count(F.lit(1)).alias("pages")).withColumn("core", F.col("pages"))

    def step(editors: DataFrame) -> DataFrame:
        levels = _tightest(shared.join(editors.select("user_name", "core"), "user_name"), "page", "core")
        reached = _tightest(shared.join(levels.withColumnRenamed("h", "level"), "page"), "user_name", "level")
        h = F.coalesce("h", F.lit(1).cast("long"))
        return editors.join(reached, "user_name", "left").select("user_name", "pages", h.alias("core"), (h != F.col("core")).alias("changed"))

    return iterate_table(degrees, step, max_rounds)


def bot_edit_share(spark: SparkSession, tables_dir: str, size_ms: int = 60_000) -> DataFrame:
    """Per channel and minute of arrival: edits, edits by bots, and net bytes by bots and by
    everyone else (null byte changes add nothing)."""
    edits = distinct_edits(spark, tables_dir, ["arrival_ts", "channel", "is_bot", "byte_diff"])
    windowed = tumbling_window_start(edits, "arrival_ts", size_ms)
    change = F.coalesce(F.col("byte_diff").cast("bigint"), F.lit(0).cast("bigint"))
    counts = windowed.groupBy(WINDOW_START_US, "channel").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(F.col("is_bot")).alias("bot_edits"),
        F.sum(F.when(F.col("is_bot"), change).otherwise(F.lit(0).cast("bigint"))).alias("bot_bytes"),
        F.sum(F.when(F.col("is_bot"), F.lit(0).cast("bigint")).otherwise(change)).alias("other_bytes"),
    )
    return with_window_bounds(counts, size_ms)


# Each edit once with its event instant.
EDIT_EVENT_INGEST_SQL = """
SELECT DISTINCT edit_id, ts_ms, make_timestamp(ts_ms * 1000) AS event_ts, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts,
       channel, title, user_name,
       byte_diff, summary, diff_url, is_minor, is_bot, is_new
FROM edit_events
"""

# Net bytes per user per 5 s of arrival.
NET_BYTES_PER_USER_SQL = """
WITH e AS (SELECT DISTINCT * FROM edit_events),
w AS (SELECT (epoch_us(arrival_ts) // 5000000) * 5000000 AS s, user_name, byte_diff FROM e)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, user_name,
       coalesce(sum(byte_diff), 0)::BIGINT AS bytes
FROM w GROUP BY s, user_name
"""

# The same sums as '(user,bytes)' messages.
NET_BYTES_MESSAGES_SQL = """
WITH e AS (SELECT DISTINCT * FROM edit_events),
w AS (SELECT (epoch_us(arrival_ts) // 5000000) * 5000000 AS s, user_name, byte_diff FROM e),
g AS (SELECT s, user_name, coalesce(sum(byte_diff), 0)::BIGINT AS bytes FROM w GROUP BY s, user_name)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, user_name,
       '(' || coalesce(user_name, 'null') || ',' || bytes::VARCHAR || ')' AS message
FROM g
"""

# Late status of each edit: watermark is the max earlier ts_ms in arrival order minus 3000.
EDIT_LATE_ROWS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, arrival_ts, channel, ts_ms FROM edit_events),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY arrival_ts, edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000
              AS watermark_ms FROM e)
SELECT edit_id, channel, ts_ms, watermark_ms,
       CASE WHEN watermark_ms IS NOT NULL AND (ts_ms - ((ts_ms % 10000) + 10000) % 10000) + 9999 <= watermark_ms THEN 'dropped'
            WHEN watermark_ms IS NOT NULL AND ts_ms <= watermark_ms THEN 'late_kept'
            ELSE 'on_time' END AS status
FROM m
"""

# Edits per channel and 10 s event window, leaving out the dropped ones.
CHANNEL_EDIT_COUNT_SQL = f"""
WITH l AS ({EDIT_LATE_ROWS_SQL}),
k AS (SELECT ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS s, channel FROM l WHERE status <> 'dropped')
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end, channel,
       count(*)::BIGINT AS edits
FROM k GROUP BY s, channel
"""

# Total, counted and dropped edits.
WATERMARK_DROP_COUNT_SQL = f"""
WITH l AS ({EDIT_LATE_ROWS_SQL})
SELECT count(*)::BIGINT AS edits, count(*) FILTER (WHERE status <> 'dropped')::BIGINT AS counted,
       count(*) FILTER (WHERE status = 'dropped')::BIGINT AS dropped
FROM l
"""

# Edits, bot edits and net bytes per channel and minute of arrival.
BOT_EDIT_SHARE_SQL = """
WITH e AS (SELECT DISTINCT edit_id, arrival_ts, channel, is_bot, byte_diff FROM edit_events),
w AS (SELECT (epoch_us(arrival_ts) // 60000000) * 60000000 AS s, channel, is_bot, coalesce(byte_diff, 0)::BIGINT AS b FROM e)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end, channel,
       count(*)::BIGINT AS edits, count(*) FILTER (WHERE is_bot)::BIGINT AS bot_edits,
       coalesce(sum(b) FILTER (WHERE is_bot), 0)::BIGINT AS bot_bytes,
       coalesce(sum(b) FILTER (WHERE NOT is_bot), 0)::BIGINT AS other_bytes
FROM w GROUP BY s, channel
"""

# The ten most edited pages per channel and 10-minute window, each edit once.
MOST_EDITED_PAGES_SQL = """
WITH e AS (SELECT DISTINCT edit_id, arrival_ts, channel, title, user_name FROM edit_events),
p AS (SELECT (epoch_us(arrival_ts) // 600000000) * 600000000 AS s, channel, title,
             count(*)::BIGINT AS edits, count(DISTINCT user_name)::BIGINT AS editors FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY s, channel ORDER BY edits DESC, title)::INT AS rank FROM p)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, channel, rank, title, edits, editors
FROM r WHERE rank <= 10
"""

# Edits undone by the next editor of the page, and edits that undo another's, per editor.
EDITOR_REVERTS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, channel, title, user_name, ts_ms, summary FROM edit_events),
w AS (SELECT *, coalesce(regexp_matches(' ' || summary || ' ', '[^A-Za-z0-9_]([Rr][Ee][Vv][Ee][Rr][Tt]|[Rr][Vv])[^A-Za-z0-9_]'), false) AS says FROM e),
p AS (SELECT user_name, ts_ms,
             says AND lag(edit_id) OVER page IS NOT NULL AND lag(user_name) OVER page IS DISTINCT FROM user_name AS reverts,
             coalesce(lead(says) OVER page, false) AND lead(user_name) OVER page IS DISTINCT FROM user_name AS reverted,
             lead(ts_ms) OVER page - ts_ms AS ms
      FROM w WINDOW page AS (PARTITION BY channel, title ORDER BY ts_ms, edit_id))
SELECT user_name, count(*)::BIGINT AS edits, count(*) FILTER (reverted)::BIGINT AS reverted,
       count(*) FILTER (reverts)::BIGINT AS reverts, avg(ms) FILTER (reverted) AS mean_ms
FROM p GROUP BY user_name
"""
