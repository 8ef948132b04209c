"""What users do within one session: flows completed and features used together.

**Funnel.** A session reaches step k of a flow if it holds the flow's first k
features in order, each strictly later than the one before.  Taking the
earliest possible row for every step decides that in one pass over a session's
rows in time order.  One account may send a large share of all rows, so a
session is not read as a whole: for each part of it, tasks work out how far the
part leads from *every* step a session may have reached before it.  These short
lists, one per part and flow, are then applied in time order.  A part ends with
a segment or an Arrow batch, never between rows of equal time.
That takes a list per part and flow, so only users with very many rows are treated
so.  All rows of any other user meet in one task, which follows the flows'
common beginnings together and returns nothing but counts.

**Co-usage.** Sessions with the same set of features are counted first; pairs
are formed once per distinct set and carry its count.  Large sets are cut into
blocks, and pairs of blocks are dealt to tasks, so no task forms all pairs of a
session that used thousands of features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurepulse.operators.sessions import SEGMENT_KEYS, SESSION_GAP_MINUTES, segment_rows, session_segments

FLOWS_PER_PASS = 20_000
#: Users with more rows are followed in parts.
BUSY_ROWS = 250_000
CHUNK_ROWS = 1_000_000
SET_BLOCK = 128


def _changes(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """True where a row differs from the one before it in any of the columns; the first row does."""
    out = np.ones(batch.num_rows, bool)
    out[1:] = False
    for name in names:
        column = batch[name]
        out[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return out


def _advances(batch: pa.RecordBatch, flows: list[tuple[int, list[str]]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(flow id, first rows of segments, reached step from every earlier step) for segments that lead further."""
    segment = np.cumsum(_changes(batch, SEGMENT_KEYS)) - 1
    moment = np.cumsum(_changes(batch, [*SEGMENT_KEYS, "us"])) - 1
    firsts = np.flatnonzero(np.diff(segment, prepend=-1))
    owner = segment[np.flatnonzero(np.diff(moment, prepend=-1))]
    encoded = batch["feature_id"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    cuts = np.searchsorted(codes[order], np.arange(len(encoded.dictionary) + 1))
    moments = {f: moment[order[cuts[i] : cuts[i + 1]]] for i, f in enumerate(encoded.dictionary.to_pylist())}
    for flow, features in flows:
        if not any(f in moments for f in features):
            continue
        reached = np.tile(np.arange(len(features)), (len(firsts), 1))
        for start in range(len(features)):
            at, alive = moment[firsts] - 1, np.arange(len(firsts))
            for step in range(start, len(features)):
                found = moments.get(features[step])
                if found is None or not len(alive):
                    break
                place = np.searchsorted(found, at, "right")
                later = found[np.minimum(place, len(found) - 1)]
                ok = (place < len(found)) & (owner[later] == alive)
                at, alive = later[ok], alive[ok]
                reached[alive, start] = step + 1
        moved = np.flatnonzero((reached > np.arange(len(features))).any(axis=1))
        if len(moved):
            yield flow, firsts[moved], reached[moved]


def _advance_batches(batches: Iterator[pa.RecordBatch], flows: list[tuple[int, list[str]]]) -> Iterator[pa.RecordBatch]:
    held: pa.RecordBatch | None = None

    def advanced(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for flow, rows, reached in _advances(batch, flows):
            part = batch.select([*SEGMENT_KEYS, "us"]).take(pa.array(rows))
            lists = pa.ListArray.from_arrays(
                np.arange(0, reached.size + 1, reached.shape[1], dtype=np.int32), reached.astype(np.int32).ravel()
            )
            columns = [*part.columns, pa.array(np.full(len(rows), flow)), lists]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "flow_id", "reached"])

    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if batch.num_rows:
            # Rows that share the last moment may go on in the next batch.
            last = int(np.flatnonzero(_changes(batch, [*SEGMENT_KEYS, "us"]))[-1])
            held = batch.slice(last)
            yield from advanced(batch.slice(0, last)) if last else ()
    if held is not None:
        yield from advanced(held)


def _beginnings(flows: list[tuple[int, list[str]]]) -> dict:
    """The flows as a tree: each feature leads to those that may follow it.  Nothing follows a null."""
    tree: dict = {}
    for _, features in flows:
        at = tree
        for feature in features:
            if feature is None:
                break
            at = at.setdefault(feature, {})
    return tree


def _users_by_beginning(batch: pa.RecordBatch, tree: dict, gap: int, counts: Counter) -> None:
    """Add the users of ``batch``, whose rows are whole and in (user, time) order, to ``counts`` per beginning of a flow."""
    us = batch["us"].to_numpy()
    new_user = _changes(batch, ["user_id"])
    opens = new_user | (np.diff(us, prepend=us[:1]) > gap)
    session = np.cumsum(opens) - 1
    user = (np.cumsum(new_user) - 1)[opens]
    moment = np.cumsum(opens | (np.diff(us, prepend=us[:1]) != 0)) - 1
    owner = session[np.flatnonzero(np.diff(moment, prepend=-1))]
    encoded = batch["feature_id"].dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy()
    order = np.argsort(codes, kind="stable")
    cuts = np.searchsorted(codes[order], np.arange(len(encoded.dictionary) + 1))
    moments = {f: moment[order[cuts[i] : cuts[i + 1]]] for i, f in enumerate(encoded.dictionary.to_pylist())}

    todo = [((), tree, None, None)]
    while todo:
        done, following, at, alive = todo.pop()
        for feature, later in following.items():
            found = moments.get(feature)
            if found is None:
                continue
            if at is None:
                reached = owner[found]
                first = np.flatnonzero(np.diff(reached, prepend=-1))
                reached, places = reached[first], found[first]
            else:
                place = np.searchsorted(found, at, "right")
                places = found[np.minimum(place, len(found) - 1)]
                ok = (place < len(found)) & (owner[places] == alive)
                reached, places = alive[ok], places[ok]
            if len(reached):
                counts[(*done, feature)] += 1 + int(np.count_nonzero(np.diff(user[reached])))
                if later:
                    todo.append(((*done, feature), later, places, reached))


def _beginning_batches(batches: Iterator[pa.RecordBatch], tree: dict, gap: int) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= CHUNK_ROWS:
            chunk = pa.concat_batches(held)
            # The last user may go on in the next batch.
            last = int(np.flatnonzero(_changes(chunk, ["user_id"]))[-1])
            if last:
                _users_by_beginning(chunk.slice(0, last), tree, gap, counts)
            held = [chunk.slice(last)]
    if sum(b.num_rows for b in held):
        _users_by_beginning(pa.concat_batches(held), tree, gap, counts)
    if counts:
        yield pa.record_batch([pa.array(map(list, counts), pa.list_(pa.string())), pa.array(counts.values(), pa.int64())], ["beginning", "n"])


def session_funnel(events: DataFrame, flows: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per flow and step, the users with a session that reached it: (flow_id, step, name, feature_id, users, conversion).

    conversion is the share of the previous step's users, null at the first step
    and after a step without users.  Features compare as exact text; a null in a
    flow is reached by nobody.  ``flow_id`` identifies a flow.  The flows are
    sent to the tasks in blocks, one pass over the sessions for each.
    """
    # At most one user per BUSY_ROWS rows.
    busy = [r.user_id for r in events.where("user_id IS NOT NULL").groupBy("user_id").count().where(F.col("count") > BUSY_ROWS).collect()]
    is_busy = F.col("user_id").isin(busy)
    n_rows = events.count()
    marked = segment_rows(events.where(is_busy), n_rows, gap_minutes)
    sessions = session_segments(marked, n_rows, gap_minutes)
    others = (
        events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull() & ~is_busy)
        .select("user_id", F.unix_micros("timestamp").alias("us"), "feature_id")
        .repartition("user_id")
        .sortWithinPartitions("user_id", "us")
    )
    schema = "user_id string, bucket long, us long, flow_id long, reached array<int>"
    parts, counted, block = [], [], []

    def add_pass() -> None:
        wanted = sorted({f for _, features in block for f in features if f is not None})
        # All rows of a segment lie in one partition.
        rows = (
            marked.where(F.col("feature_id").isin(wanted))
            .select(*SEGMENT_KEYS, "us", "feature_id")
            .sortWithinPartitions(*SEGMENT_KEYS, "us")
        )
        todo = list(block)
        parts.append(rows.mapInArrow(lambda batches: _advance_batches(batches, todo), schema))
        tree, gap = _beginnings(block), gap_minutes * 60_000_000
        counted.append(others.mapInArrow(lambda batches: _beginning_batches(batches, tree, gap), "beginning array<string>, n long"))

    for flow in flows.select("flow_id", "features").where(F.size("features") > 0).toLocalIterator():
        block.append((flow.flow_id, list(flow.features)))
        if len(block) == FLOWS_PER_PASS:
            add_pass()
            block = []
    if block or not parts:
        add_pass()
    advances = reduce(DataFrame.unionByName, parts)
    # Passes may share beginnings, with the same count in each.
    by_beginning = reduce(
        DataFrame.unionByName, [c.groupBy("beginning").agg(F.sum("n").alias("n")) for c in counted]
    ).groupBy("beginning").agg(F.max("n").alias("n"))

    def onwards(step, part):
        return F.coalesce(F.get(part["reached"], step), step)

    in_order = F.array_sort(F.collect_list(F.struct("us", "reached")))
    furthest = (
        advances.join(sessions, SEGMENT_KEYS)
        .groupBy("flow_id", "user_id", "session")
        .agg(F.aggregate(in_order, F.lit(0), onwards).alias("step"))
        .groupBy("flow_id", "user_id")
        .agg(F.max("step").alias("step"))
        .groupBy("flow_id", "step")
        .agg(F.count(F.lit(1)).alias("ended"))
    )
    steps = flows.select("flow_id", "name", "features", F.posexplode("features").alias("pos", "feature_id"))
    by_step = Window.partitionBy("flow_id").orderBy("step")
    users = F.coalesce(F.sum("ended").over(by_step.rowsBetween(0, Window.unboundedFollowing)), F.lit(0)) + F.coalesce("n", F.lit(0))
    before = F.lag("users").over(by_step)
    return (
        steps.withColumn("step", F.col("pos") + 1)
        .withColumn("beginning", F.slice("features", 1, F.col("step")))
        .join(furthest, ["flow_id", "step"], "left")
        .join(by_beginning, "beginning", "left")
        .withColumn("users", users)
        .select(
            "flow_id",
            F.col("step").cast("long").alias("step"),
            "name",
            "feature_id",
            "users",
            F.when(before > 0, F.col("users") / before).alias("conversion"),
        )
    )


def feature_co_usage(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Pairs of features that share a session, with how often and the lift over chance.

    Columns: feature_a, feature_b (feature_a first by code point), sessions_a,
    sessions_b, sessions_both, lift = sessions_both * N / (sessions_a *
    sessions_b) over the N sessions that hold any feature.
    """
    n_rows = events.count()
    marked = segment_rows(events, n_rows, gap_minutes)
    used = marked.where(F.col("feature_id").isNotNull()).select(*SEGMENT_KEYS, "feature_id").distinct()
    sets = (
        used.join(session_segments(marked, n_rows, gap_minutes), SEGMENT_KEYS)
        .groupBy("user_id", "session")
        .agg(F.array_sort(F.collect_set("feature_id")).alias("features"))
        .groupBy("features")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = sets.agg(F.sum("n").alias("total"))
    single = sets.select(F.explode("features").alias("feature"), "n").groupBy("feature").agg(F.sum("n").alias("sessions"))

    def block(i):
        return F.slice("features", i * SET_BLOCK + 1, SET_BLOCK)

    last = F.floor((F.size("features") - 1) / SET_BLOCK).cast("int")
    blocks = (
        sets.where(F.size("features") > 1)
        .select("features", "n", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
        .select("features", "n", "i", F.explode(F.sequence("i", "last")).alias("j"))
        .select("n", (F.col("i") == F.col("j")).alias("same"), block(F.col("i")).alias("left"), block(F.col("j")).alias("right"))
        .repartition("left", "right")
    )
    later = F.when(F.col("same"), F.slice("right", F.col("pos") + 2, SET_BLOCK)).otherwise(F.col("right"))
    pairs = (
        blocks.select("n", "same", "right", F.posexplode("left").alias("pos", "feature_a"))
        .select("n", "feature_a", F.explode(later).alias("feature_b"))
        .groupBy("feature_a", "feature_b")
        .agg(F.sum("n").alias("sessions_both"))
    )
    lift = F.col("sessions_both") * F.col("total").cast("double") / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return (
        pairs.join(single.select(F.col("feature").alias("feature_a"), F.col("sessions").alias("sessions_a")), "feature_a")
        .join(single.select(F.col("feature").alias("feature_b"), F.col("sessions").alias("sessions_b")), "feature_b")
        .crossJoin(F.broadcast(total))
        .select("feature_a", "feature_b", "sessions_a", "sessions_b", "sessions_both", lift.alias("lift"))
    )
