"""Sessions of user activity and feature-to-feature navigation.

A user's rows, ordered by time, split into sessions wherever a row comes more
than ``gap_minutes`` after the previous one (a gap of exactly ``gap_minutes``
continues the session).

Sessionizing is sequential per user, and one account may send a large share
of all rows, so the rows of one user are never sorted in a single task:

1. time is cut into buckets as long as the gap; a user's rows in one bucket
   always share a session and make up a segment;
2. segments are stitched per user: a segment opens a new session when it
   starts more than the gap after the previous segment ended.

Both steps are dealt to more tasks the more rows there are, so that what one
task holds stays bounded.

Per-segment summaries carry what stitching needs: bounds, row counts, the
set of features and the first and last feature in (timestamp, feature_id)
order, so transitions that cross a bucket's boundary are found too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurepulse.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date

SESSION_GAP_MINUTES = 30


SEGMENT_KEYS = ["user_id", "bucket"]
ROWS_PER_TASK = 1_000_000


def _dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to the usual number of tasks, or to more if ``rows`` rows would be too many for them."""
    tasks = -(-rows // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df.repartition(*keys)


def segment_rows(events: DataFrame, n_rows: int, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Rows with a user and their segment, the ``bucket`` of time they lie in; a segment's rows share a partition.

    ``n_rows``, the number of ``events``, decides over how many tasks they are dealt.
    """
    width = F.lit(max(gap_minutes * 60_000_000, 1)).cast("bigint")
    micros = F.unix_micros(F.col("timestamp"))
    rows = events.where(F.col("user_id").isNotNull()).select(
        "user_id",
        "timestamp",
        "feature_id",
        F.call_function("div", micros - F.pmod(micros, width), width).alias("bucket"),
        micros.alias("us"),
    )
    return _dealt(rows, n_rows, *SEGMENT_KEYS)


def session_segments(marked: DataFrame, n_rows: int, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """(user_id, bucket, session): the number of the user's session that each segment belongs to."""
    bounds = marked.groupBy(*SEGMENT_KEYS).agg(F.min("us").alias("start_us"), F.max("us").alias("end_us"))
    return _stitch(bounds, n_rows, gap_minutes).select(*SEGMENT_KEYS, "session")


def _segments(events: DataFrame, n_rows: int, gap_minutes: int) -> tuple[DataFrame, DataFrame]:
    """(segments, in-segment transitions) of rows with a user."""
    marked = segment_rows(events, n_rows, gap_minutes)
    keys = SEGMENT_KEYS
    feature_rows = F.when(F.col("feature_id").isNotNull(), F.struct("us", "feature_id"))
    segments = marked.groupBy(*keys).agg(
        F.min("us").alias("start_us"),
        F.max("us").alias("end_us"),
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.count(F.lit(1)).alias("events"),
        F.collect_set("feature_id").alias("features"),
        F.min(feature_rows).getField("feature_id").alias("first_feature"),
        F.max(feature_rows).getField("feature_id").alias("last_feature"),
    )
    nav = Window.partitionBy(*keys).orderBy("us", "feature_id")
    inner = (
        marked.where(F.col("feature_id").isNotNull())
        .select(F.lag("feature_id").over(nav).alias("src"), F.col("feature_id").alias("dst"))
        .where(F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
    )
    return segments, inner


def _stitch(segments: DataFrame, n_rows: int, gap_minutes: int) -> DataFrame:
    """Segments with a per-user session number."""
    gap = gap_minutes * 60_000_000
    per_user = Window.partitionBy("user_id").orderBy("start_us")
    prev_end = F.lag("end_us").over(per_user)
    opens = F.when(prev_end.isNull() | (F.col("start_us") - prev_end > F.lit(gap)), 1).otherwise(0)
    running = per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _dealt(segments, n_rows, "user_id").withColumn("opens", opens).withColumn("session", F.sum("opens").over(running))


def sessionize_events(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session: (user_id, session_start, session_end, events, features).

    Segment feature sets are exploded and counted distinct per session, which
    Spark aggregates per (user, session, feature) with a map that can spill;
    a session of an always-on account spanning many hours never gathers its
    segments' feature lists in one buffer.  Each segment's rows count once,
    on its first exploded row.
    """
    n_rows = events.count()
    segments, _ = _segments(events, n_rows, gap_minutes)
    stitched = _stitch(segments, n_rows, gap_minutes)
    flat = stitched.select(
        "user_id", "session", "start", "end", "events", F.posexplode_outer("features").alias("_pos", "_feature")
    )
    first_of_segment = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return flat.groupBy("user_id", "session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum(F.when(first_of_segment, F.col("events"))).cast("bigint").alias("events"),
        F.count_distinct("_feature").alias("features"),
    ).drop("session")


def peak_concurrent_users(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per UTC day, the most users online at one instant and the earliest such instant.

    A user is online from the first to the last row of a session, both
    included; a session counts on every day it touches.  Columns: date,
    peak_users, peak_at.

    Arrivals and departures are summed per instant, then followed within each
    UTC hour; a day only adds up its hours.  So no task sorts a whole day.
    """
    n_rows = events.count()
    marked = segment_rows(events.where(F.col("timestamp").isNotNull()), n_rows, gap_minutes)
    bounds = marked.groupBy(*SEGMENT_KEYS).agg(F.min("us").alias("start_us"), F.max("us").alias("end_us"))
    online = _stitch(bounds, n_rows, gap_minutes).groupBy("user_id", "session").agg(
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us")
    )
    first_day, last_day = (F.unix_date(utc_date(F.timestamp_micros(c))) for c in ("start_us", "end_us"))
    day_start = F.col("day") * F.lit(MICROS_PER_DAY)
    changes = (
        online.select("start_us", "end_us", F.explode(F.sequence(first_day, last_day)).alias("day"))
        .select(
            "day",
            F.inline(
                F.array(
                    F.struct(F.greatest("start_us", day_start).alias("us"), F.lit(1).alias("change")),
                    F.struct((F.least("end_us", day_start + F.lit(MICROS_PER_DAY - 1)) + 1).alias("us"), F.lit(-1).alias("change")),
                )
            ),
        )
        .withColumn("hour", F.floor((F.col("us") - day_start) / F.lit(MICROS_PER_HOUR)))
    )
    changes = _dealt(changes, n_rows, "day", "hour").groupBy("day", "hour", "us").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("day", "hour").orderBy("us")
    # The largest struct holds the most users and, among equals, the earliest instant.
    hours = (
        changes.withColumn("users", F.sum("change").over(so_far))
        .groupBy("day", "hour")
        .agg(F.sum("change").alias("change"), F.max(F.struct("users", (-F.col("us")).alias("before"))).alias("top"))
    )
    earlier = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    users = F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("top.users")
    peaks = hours.select("day", F.struct(users.alias("users"), "top.before").alias("top")).groupBy("day").agg(F.max("top").alias("top"))
    return peaks.select(
        F.date_from_unix_date("day").alias("date"),
        F.col("top.users").alias("peak_users"),
        F.timestamp_micros(-F.col("top.before")).alias("peak_at"),
    )


def feature_transitions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """(src, dst, weight): consecutive distinct features within sessions.

    Within a session, rows with a feature are taken in (timestamp, feature_id)
    order and each consecutive pair with different features adds one.
    """
    n_rows = events.count()
    segments, inner = _segments(events, n_rows, gap_minutes)
    stitched = _stitch(segments, n_rows, gap_minutes).where(F.col("first_feature").isNotNull())
    in_session = Window.partitionBy("user_id", "session").orderBy("start_us")
    crossing = (
        stitched.select(
            F.lag("last_feature").over(in_session).alias("src"),
            F.col("first_feature").alias("dst"),
        )
        .where(F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
    )
    return inner.unionByName(crossing).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("weight")
    )
