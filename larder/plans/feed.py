"""Batch jobs over the recipe change feed and its agreement with the dumps.

Messages are delivered at least once: rows sharing (feed_partition,
msg_offset) are copies.  Changes may also be re-sent under a new offset, so
the unit of a change is its ``change_id``.  Payloads are parsed once into a
VARIANT (see :mod:`larder.functions.feed`).

Per-recipe and per-partition keys are hot in this feed, so every grouping
below is a partially aggregated ``groupBy``, and ordered scans along a key use
:func:`larder.operators.sequence.sequence_steps`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.feed import op_class, parse_payload
from larder.operators.latest import current_versions
from larder.operators.quantiles import exact_percentiles
from larder.operators.sequence import sequence_steps
from larder.sources.tables import RECIPE_FIELDS, change_feed, recipe_dump

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
SESSION_GAP_MINUTES = 30
LATE_AFTER_HOURS = 24


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per (feed_partition, msg_offset); redelivered copies are dropped before the shuffle."""
    return feed.dropDuplicates(["feed_partition", "msg_offset"])


def parsed_messages(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Feed rows with their payload fields parsed (see :func:`larder.functions.feed.parse_payload`)."""
    return parse_payload(distinct_messages(feed) if distinct else feed)


def lag_micros() -> F.Column:
    return F.unix_micros("msg_ts") - F.unix_micros("changed_at")


# --- parsing and de-duplication ---------------------------------------------

def feed_payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct message with its payload parsed into typed fields and a malformed flag."""
    return parsed_messages(change_feed(spark, root)).select(
        "feed_partition", "msg_offset", "malformed", "change_id", "op", "changed_at", "url", "name",
        "cookTime", "prepTime",
    )


def _duck_str(path: str) -> str:
    return f"CASE WHEN obj AND json_type(jp, '{path}') = 'VARCHAR' THEN json_extract_string(jp, '{path}') END"


DUCKDB_PARSED = f"""
m AS (SELECT DISTINCT ON (feed_partition, msg_offset) * FROM change_feed),
o AS (SELECT *, coalesce(json_type(jp) = 'OBJECT', false) AS obj FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM m)),
p AS (SELECT feed_partition, msg_offset, msg_ts, arrival_date, msg_key, NOT obj AS malformed,
        {_duck_str('$.change_id')} AS change_id, {_duck_str('$.op')} AS op,
        {_duck_str('$.changed_at')} AS changed_at_text,
        {_duck_str('$.recipe.url')} AS url, {_duck_str('$.recipe.name')} AS name,
        {_duck_str('$.recipe.cookTime')} AS cookTime, {_duck_str('$.recipe.prepTime')} AS prepTime
      FROM o),
q AS (SELECT *, CASE WHEN regexp_matches(changed_at_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z$')
        THEN try_strptime(changed_at_text, '%Y-%m-%dT%H:%M:%S.%gZ') END AS changed_at FROM p)"""

FEED_PAYLOAD_PARSE_SQL = f"""
WITH {DUCKDB_PARSED}
SELECT feed_partition, msg_offset, malformed, change_id, op, changed_at, url, name, cookTime, prepTime FROM q
"""


def unique_changes(feed: DataFrame, with_op: bool = False) -> DataFrame:
    """One row per change_id: where it was first seen, how many copies exist, its first op.

    ``with_op`` looks only at messages that have an op.
    """
    rows = parsed_messages(feed, distinct=False).where(F.col("change_id").isNotNull())
    if with_op:
        rows = rows.where(F.col("op").isNotNull())
    first = F.min(F.struct("msg_ts", "feed_partition", "msg_offset", "op", "arrival_date"))
    return rows.groupBy("change_id").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))


def feed_unique_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes without redeliveries and re-sent copies, keeping where each was first seen."""
    u = unique_changes(change_feed(spark, root))
    return u.select(
        "change_id",
        F.col("_first.feed_partition").alias("first_partition"),
        F.col("_first.msg_offset").alias("first_offset"),
        F.col("_first.msg_ts").alias("first_msg_ts"),
        "copies",
        F.col("_first.op").alias("op"),
    )


FEED_UNIQUE_CHANGES_SQL = f"""
WITH o AS (SELECT *, coalesce(json_type(jp) = 'OBJECT', false) AS obj FROM (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM change_feed)),
c AS (SELECT *, {_duck_str('$.change_id')} AS change_id, {_duck_str('$.op')} AS op FROM o),
r AS (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY msg_ts, feed_partition, msg_offset) AS rn,
             count(*) OVER (PARTITION BY change_id) AS copies FROM c WHERE change_id IS NOT NULL)
SELECT change_id, feed_partition AS first_partition, msg_offset AS first_offset, msg_ts AS first_msg_ts, copies, op
FROM r WHERE rn = 1
"""


def daily_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changes per arrival day of their first delivery and operation."""
    u = unique_changes(change_feed(spark, root), with_op=True)
    return u.groupBy(F.col("_first.arrival_date").alias("arrival_date"), op_class("_first.op").alias("op")).agg(
        F.count(F.lit(1)).alias("changes")
    )


DAILY_CHANGE_COUNTS_SQL = f"""
WITH o AS (SELECT *, coalesce(json_type(jp) = 'OBJECT', false) AS obj FROM (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM change_feed)),
c AS (SELECT *, {_duck_str('$.change_id')} AS change_id, {_duck_str('$.op')} AS op FROM o),
r AS (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY msg_ts, feed_partition, msg_offset) AS rn
      FROM c WHERE change_id IS NOT NULL AND op IS NOT NULL)
SELECT arrival_date, CASE WHEN lower(trim(op)) IN ('create', 'update', 'delete') THEN lower(trim(op)) ELSE 'other' END AS op,
       count(*) AS changes
FROM r WHERE rn = 1 GROUP BY ALL
"""


def redelivery_report(feed: DataFrame) -> DataFrame:
    """Per arrival day: messages read, redelivered copies and changes re-sent under a new offset.

    A redelivery is a row beyond the first for one (feed_partition,
    msg_offset); copies of a message share its arrival day.  A re-send is a
    distinct message whose change_id already arrived at an earlier
    (msg_ts, feed_partition, msg_offset).  The first position per change_id
    is an aggregate that combines inside every task, and each message looks
    up its own change's single row, so no change_id is joined row to row.
    """
    per_day = feed.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("feed_partition", "msg_offset").alias("distinct_messages"),
    )
    ids = parsed_messages(feed).where(F.col("change_id").isNotNull()).select(
        "arrival_date", "change_id", F.struct("msg_ts", "feed_partition", "msg_offset").alias("position")
    )
    first = ids.groupBy("change_id").agg(F.min("position").alias("first_position"))
    resent = ids.join(first, "change_id").groupBy("arrival_date").agg(
        F.count_if(F.col("position") != F.col("first_position")).alias("resent_changes")
    )
    return per_day.join(resent, "arrival_date", "left").select(
        "arrival_date",
        "messages",
        (F.col("messages") - F.col("distinct_messages")).alias("redelivered_copies"),
        F.coalesce("resent_changes", F.lit(0)).cast("long").alias("resent_changes"),
    )


def feed_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered copies and re-sent changes per arrival day of the change feed."""
    return redelivery_report(change_feed(spark, root))


FEED_REDELIVERY_REPORT_SQL = f"""
WITH d AS (SELECT arrival_date, count(*) AS messages,
                  count(DISTINCT (feed_partition, msg_offset)) AS distinct_messages
           FROM change_feed GROUP BY arrival_date),
{DUCKDB_PARSED},
r AS (SELECT arrival_date,
             row_number() OVER (PARTITION BY change_id ORDER BY msg_ts, feed_partition, msg_offset) AS rn
      FROM q WHERE change_id IS NOT NULL),
s AS (SELECT arrival_date, count(*) FILTER (WHERE rn > 1) AS resent_changes FROM r GROUP BY arrival_date)
SELECT d.arrival_date, d.messages, d.messages - d.distinct_messages AS redelivered_copies,
       coalesce(s.resent_changes, 0) AS resent_changes
FROM d LEFT JOIN s USING (arrival_date)
"""


def feed_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Changes that reached the stream more than a day after they happened."""
    p = parsed_messages(change_feed(spark, root)).where(F.col("changed_at").isNotNull())
    late = p.where(lag_micros() > LATE_AFTER_HOURS * MICROS_PER_HOUR)
    return late.select("feed_partition", "msg_offset", "msg_key", "changed_at", "msg_ts",
                       (lag_micros() / MICROS_PER_HOUR).alias("lag_hours"))


FEED_LATE_EVENTS_SQL = f"""
WITH {DUCKDB_PARSED}
SELECT feed_partition, msg_offset, msg_key, changed_at, msg_ts,
       (epoch_us(msg_ts) - epoch_us(changed_at)) / 3600000000.0 AS lag_hours
FROM q WHERE changed_at IS NOT NULL AND epoch_us(msg_ts) - epoch_us(changed_at) > 86400000000
"""


def valid_changes(feed: DataFrame) -> DataFrame:
    """Distinct messages that describe a usable change: ids, known op, event time and url.

    'upsert' and 'merge' count as updates; other unknown ops are dropped.
    """
    p = parsed_messages(feed).withColumn("op_kind", op_class("op", unknown=None, merge_update=True))
    return p.where(
        F.col("change_id").isNotNull() & F.col("op_kind").isNotNull() & F.col("changed_at").isNotNull()
        & F.col("url").isNotNull()
    )


def latest_feed_state(feed: DataFrame) -> DataFrame:
    """Per url, its newest change by event time (ties: later msg_ts, then partition and offset)."""
    newest = F.max(F.struct(
        "changed_at", "msg_ts", "feed_partition", "msg_offset", "op_kind", "change_id",
        *[F.col(f) for f in RECIPE_FIELDS if f != "url"],
    ))
    state = valid_changes(feed).groupBy("url").agg(newest.alias("_w"))
    deleted = F.col("_w.op_kind") == "delete"
    return state.select(
        "url",
        deleted.alias("deleted"),
        F.col("_w.changed_at").alias("changed_at"),
        F.col("_w.change_id").alias("change_id"),
        F.when(~deleted, F.col("_w.cookTime")).alias("cookTime"),
        F.when(~deleted, F.col("_w.name")).alias("name"),
        F.col("_w").alias("winner"),
    )


def feed_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each recipe's current state according to the change feed alone."""
    return latest_feed_state(change_feed(spark, root)).drop("winner")


FEED_LATEST_STATE_SQL = f"""
WITH {DUCKDB_PARSED},
v AS (SELECT *, CASE WHEN lower(trim(op)) IN ('upsert', 'merge') THEN 'update'
                     WHEN lower(trim(op)) IN ('create', 'update', 'delete') THEN lower(trim(op)) END AS kind
      FROM q WHERE change_id IS NOT NULL AND changed_at IS NOT NULL AND url IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY changed_at DESC, msg_ts DESC, feed_partition DESC,
                                   msg_offset DESC) AS rn FROM v WHERE kind IS NOT NULL)
SELECT url, kind = 'delete' AS deleted, changed_at, change_id,
       CASE WHEN kind <> 'delete' THEN cookTime END AS cookTime, CASE WHEN kind <> 'delete' THEN name END AS name
FROM w WHERE rn = 1
"""


def feed_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose stream key is missing or differs from the recipe url in the payload."""
    p = parsed_messages(change_feed(spark, root)).where(F.col("url").isNotNull())
    bad = p.where(F.col("msg_key").isNull() | (F.col("msg_key") != F.col("url")))
    return bad.select("feed_partition", "msg_offset", "msg_key", F.col("url").alias("payload_url"))


FEED_KEY_MISMATCH_SQL = f"""
WITH {DUCKDB_PARSED}
SELECT feed_partition, msg_offset, msg_key, url AS payload_url FROM q
WHERE url IS NOT NULL AND (msg_key IS NULL OR msg_key <> url)
"""


def feed_arrival_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: messages, mean, exact 95th percentile and maximum of the delivery lag.

    Lags are nearly all distinct, so the exact percentile uses the
    distributed rank search of :func:`exact_percentiles` rather than an
    aggregate that keeps every value of a day in one buffer.
    """
    p = parsed_messages(change_feed(spark, root)).where(F.col("changed_at").isNotNull())
    lags = p.select("arrival_date", (lag_micros() / MICROS_PER_SECOND).alias("lag"))
    basic = lags.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag")
    )
    p95 = exact_percentiles(lags, ["arrival_date"], "lag", {"p95_lag": 0.95})
    return basic.join(p95, "arrival_date", "left").select("arrival_date", "messages", "mean_lag", "p95_lag", "max_lag")


FEED_ARRIVAL_LAG_STATS_SQL = f"""
WITH {DUCKDB_PARSED}, l AS (
  SELECT arrival_date, (epoch_us(msg_ts) - epoch_us(changed_at)) / 1000000.0 AS lag FROM q WHERE changed_at IS NOT NULL)
SELECT arrival_date, count(*) AS messages, avg(lag) AS mean_lag, quantile_cont(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM l GROUP BY arrival_date
"""


def feed_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per feed partition, each offset's distance from the previous one and the time between them.

    A feed partition holds a large share of all messages, so the ordered
    scan runs over range slices of (partition, offset), not one task per
    partition.
    """
    msgs = distinct_messages(change_feed(spark, root)).select("feed_partition", "msg_offset", "msg_ts")
    seq = sequence_steps(msgs, ["feed_partition"], ["msg_offset"], lag=["msg_offset", "msg_ts"])
    return seq.where(F.col("seq_pos") > 1).select(
        "feed_partition",
        "msg_offset",
        F.col("prev_msg_offset").alias("prev_offset"),
        (F.col("msg_offset") - F.col("prev_msg_offset") - 1).alias("missing"),
        ((F.unix_micros("msg_ts") - F.unix_micros("prev_msg_ts")) / MICROS_PER_SECOND).alias("gap_seconds"),
    )


FEED_OFFSET_GAPS_SQL = """
WITH m AS (SELECT DISTINCT feed_partition, msg_offset, msg_ts FROM change_feed),
s AS (SELECT *, lag(msg_offset) OVER w AS prev_offset, lag(msg_ts) OVER w AS prev_ts
      FROM m WINDOW w AS (PARTITION BY feed_partition ORDER BY msg_offset))
SELECT feed_partition, msg_offset, prev_offset, msg_offset - prev_offset - 1 AS missing,
       (epoch_us(msg_ts) - epoch_us(prev_ts)) / 1000000.0 AS gap_seconds
FROM s WHERE prev_offset IS NOT NULL
"""


def edit_sessions(feed: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Bursts of changes per recipe with no pause longer than ``gap_minutes``, by event time."""
    p = parsed_messages(feed).where(F.col("msg_key").isNotNull() & F.col("changed_at").isNotNull())
    events = p.select(F.col("msg_key").alias("url"), "changed_at", "feed_partition", "msg_offset")
    seq = sequence_steps(events, ["url"], ["changed_at", "feed_partition", "msg_offset"], lag=["changed_at"])
    gap = F.unix_micros("changed_at") - F.unix_micros("prev_changed_at")
    starts = seq.withColumn(
        "_new", F.when((F.col("seq_pos") == 1) | (gap > gap_minutes * 60 * MICROS_PER_SECOND), 1).otherwise(0)
    ).select("url", "changed_at", "feed_partition", "msg_offset", "_new")
    numbered = sequence_steps(starts, ["url"], ["changed_at", "feed_partition", "msg_offset"], running=["_new"])
    return numbered.groupBy("url", "run__new").agg(
        F.min("changed_at").alias("session_start"),
        (F.max("changed_at") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("changes"),
    ).drop("run__new")


def feed_recipe_edit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Editing sessions per recipe: changes with no pause over 30 minutes, by event time."""
    return edit_sessions(change_feed(spark, root))


FEED_RECIPE_EDIT_SESSIONS_SQL = f"""
WITH {DUCKDB_PARSED},
e AS (SELECT msg_key AS url, changed_at, feed_partition, msg_offset FROM q
      WHERE msg_key IS NOT NULL AND changed_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(changed_at) OVER w IS NULL
                       OR epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY url ORDER BY changed_at, feed_partition, msg_offset)),
s AS (SELECT *, sum(new) OVER (PARTITION BY url ORDER BY changed_at, feed_partition, msg_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT url, min(changed_at) AS session_start, max(changed_at) + INTERVAL 30 MINUTES AS session_end, count(*) AS changes
FROM s GROUP BY url, session
"""


# --- dumps against the feed -------------------------------------------------

def dump_urls(spark: SparkSession, root: str) -> DataFrame:
    return recipe_dump(spark, root).where(F.col("url").isNotNull()).select("url").distinct()


def feed_only_recipes(spark: SparkSession, root: str) -> DataFrame:
    """Recipe urls the feed talks about that never appeared in any dump, with message counts."""
    feed = change_feed(spark, root).where(F.col("msg_key").isNotNull())
    per_key = feed.groupBy(F.col("msg_key").alias("url")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_ts").alias("first_msg_ts")
    )
    return per_key.join(dump_urls(spark, root), "url", "left_anti")


FEED_ONLY_RECIPES_SQL = """
SELECT msg_key AS url, count(*) AS messages, min(msg_ts) AS first_msg_ts FROM change_feed
WHERE msg_key IS NOT NULL AND msg_key NOT IN (SELECT url FROM recipe_dump WHERE url IS NOT NULL)
GROUP BY msg_key
"""


def dump_feed_url_sets(spark: SparkSession, root: str) -> DataFrame:
    """How many urls are in both dump and feed, only in the dump, only in the feed (always three rows)."""
    d = dump_urls(spark, root).withColumn("_d", F.lit(True))
    f = (change_feed(spark, root).where(F.col("msg_key").isNotNull()).select(F.col("msg_key").alias("url"))
         .distinct().withColumn("_f", F.lit(True)))
    j = d.join(f, "url", "full_outer")
    counts = j.agg(
        F.count_if(F.col("_d") & F.col("_f")).alias("both"),
        F.count_if(F.col("_d") & F.col("_f").isNull()).alias("dump_only"),
        F.count_if(F.col("_d").isNull() & F.col("_f")).alias("feed_only"),
    )
    return counts.unpivot([], ["both", "dump_only", "feed_only"], "set_name", "urls")


DUMP_FEED_URL_SETS_SQL = """
WITH d AS (SELECT DISTINCT url FROM recipe_dump WHERE url IS NOT NULL),
f AS (SELECT DISTINCT msg_key AS url FROM change_feed WHERE msg_key IS NOT NULL)
SELECT 'both' AS set_name, (SELECT count(*) FROM d WHERE url IN (SELECT url FROM f)) AS urls
UNION ALL SELECT 'dump_only', (SELECT count(*) FROM d WHERE url NOT IN (SELECT url FROM f))
UNION ALL SELECT 'feed_only', (SELECT count(*) FROM f WHERE url NOT IN (SELECT url FROM d))
"""


def dump_line_prior_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per dump line, the feed messages and distinct changes its recipe received before the dump day.

    The join key (the recipe url) is heavily skewed, so nothing joins rows
    to rows.  The feed is reduced to counts per (url, day): messages by
    arrival day, and each change once, on the first day any copy of it
    arrived.  A running sum over each url's days (bounded by the calendar)
    then gives the counts strictly before every day, and each line looks up
    its own (url, dump day) there — one row per key on the right-hand side,
    which adaptive execution broadcasts or splits when the left is skewed.
    """
    feed = change_feed(spark, root).where(F.col("msg_key").isNotNull())
    msgs = feed.groupBy(F.col("msg_key").alias("url"), F.col("arrival_date").alias("day")).agg(
        F.count(F.lit(1)).alias("msgs")
    )
    ids = parse_payload(feed.select("msg_key", "arrival_date", "payload")).where(F.col("change_id").isNotNull())
    first_seen = ids.groupBy(F.col("msg_key").alias("url"), "change_id").agg(F.min("arrival_date").alias("day"))
    changes = first_seen.groupBy("url", "day").agg(F.count(F.lit(1)).alias("changes"))

    lines = recipe_dump(spark, root).where(F.col("url").isNotNull()).select(
        "file_id", "line_no", "url", "dump_date"
    ).dropDuplicates(["file_id", "line_no"])
    line_days = lines.select("url", F.col("dump_date").alias("day")).distinct()

    events = (
        msgs.select("url", "day", "msgs", F.lit(0).cast("long").alias("changes"))
        .unionByName(changes.select("url", "day", F.lit(0).cast("long").alias("msgs"), "changes"))
        .unionByName(line_days.select("url", "day", F.lit(0).cast("long").alias("msgs"),
                                      F.lit(0).cast("long").alias("changes")))
        .groupBy("url", "day").agg(F.sum("msgs").alias("msgs"), F.sum("changes").alias("changes"))
    )
    from pyspark.sql import Window

    before = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior = events.select(
        "url",
        F.col("day").alias("dump_date"),
        F.coalesce(F.sum("msgs").over(before), F.lit(0)).cast("long").alias("prior_messages"),
        F.coalesce(F.sum("changes").over(before), F.lit(0)).cast("long").alias("prior_changes"),
    )
    return lines.join(prior, ["url", "dump_date"], "left").select(
        "file_id", "line_no", "url",
        F.coalesce("prior_messages", F.lit(0)).alias("prior_messages"),
        F.coalesce("prior_changes", F.lit(0)).alias("prior_changes"),
    )


DUMP_LINE_PRIOR_CHANGES_SQL = f"""
WITH l AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, url, dump_date FROM recipe_dump WHERE url IS NOT NULL),
o AS (SELECT *, coalesce(json_type(jp) = 'OBJECT', false) AS obj FROM (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM change_feed)),
c AS (SELECT msg_key, arrival_date, {_duck_str('$.change_id')} AS change_id FROM o WHERE msg_key IS NOT NULL)
SELECT l.file_id, l.line_no, l.url, count(c.msg_key) AS prior_messages, count(DISTINCT c.change_id) AS prior_changes
FROM l LEFT JOIN c ON c.msg_key = l.url AND c.arrival_date < l.dump_date
GROUP BY l.file_id, l.line_no, l.url
"""


def dump_feed_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Recipes whose latest dumped version disagrees with the feed's latest state.

    For urls known to both: 'deleted_in_feed' when the feed's newest change
    deletes a recipe the dump still carries, else 'cook_time' or 'name' when
    that field differs.  ``feed_is_newer`` tells whether the feed's change
    happened after the start of the dump day, i.e. whether the dump is the
    stale side.
    """
    dump = current_versions(recipe_dump(spark, root), ["name", "cookTime"])
    feed = latest_feed_state(change_feed(spark, root)).drop("winner")
    j = dump.select("url", F.col("name").alias("dump_name"), F.col("cookTime").alias("dump_cook_time"),
                    F.col("latest_dump_date").alias("last_dump_date")).join(
        feed.select("url", "deleted", "changed_at", F.col("name").alias("feed_name"),
                    F.col("cookTime").alias("feed_cook_time")), "url", "inner")
    issue = (
        F.when(F.col("deleted"), F.lit("deleted_in_feed"))
        .when(~F.col("dump_cook_time").eqNullSafe(F.col("feed_cook_time")), F.lit("cook_time"))
        .when(~F.col("dump_name").eqNullSafe(F.col("feed_name")), F.lit("name"))
    )
    newer = F.unix_micros("changed_at") >= F.unix_date("last_dump_date").cast("long") * 86_400_000_000
    return j.select("url", issue.alias("issue"), "last_dump_date", "changed_at", newer.alias("feed_is_newer"),
                    "dump_cook_time", "feed_cook_time", "dump_name", "feed_name").where(F.col("issue").isNotNull())


def recipe_feed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The recipe snapshot with the change feed applied; deleted recipes are left out.

    Candidates per url are its latest dumped version, stamped with the start
    of its dump day, and every valid feed change, stamped with its event
    time.  The newest candidate wins (later msg_ts, partition and offset
    break ties among changes), so a replayed or late message can never
    replace a newer state.  A change replaces the whole recipe with the
    fields its payload carries.
    """
    fields = [f for f in RECIPE_FIELDS if f != "url"]
    dump = current_versions(recipe_dump(spark, root), fields).select(
        "url",
        F.timestamp_micros(F.unix_date("latest_dump_date").cast("long") * 86_400_000_000).alias("version_ts"),
        F.lit(None).cast("timestamp").alias("msg_ts"),
        F.lit(-1).alias("feed_partition"),
        F.lit(-1).cast("long").alias("msg_offset"),
        F.lit("dump").alias("source"),
        F.lit(False).alias("deleted"),
        *fields,
    )
    changes = valid_changes(change_feed(spark, root)).select(
        "url",
        F.col("changed_at").alias("version_ts"),
        "msg_ts",
        "feed_partition",
        "msg_offset",
        F.lit("feed").alias("source"),
        (F.col("op_kind") == "delete").alias("deleted"),
        *fields,
    )
    candidates = dump.unionByName(changes)
    winner = F.max(F.struct("version_ts", "msg_ts", "feed_partition", "msg_offset", "source", "deleted", *fields))
    merged = candidates.groupBy("url").agg(winner.alias("_w"))
    return merged.where(~F.col("_w.deleted")).select(
        "url", *[F.col(f"_w.{f}").alias(f) for f in fields],
        F.col("_w.version_ts").alias("version_ts"), F.col("_w.source").alias("source"),
    )
