"""Lock blocking: who waits for whom, blocking chains and wait-for cycles.

The wait-for graph of a snapshot has one edge ``blocked_pid -> blocking_pid``
per blocking pair.  Chains and cycles are found with iterative joins over
all snapshots at once (one breadth-first layer per iteration), so the work
is spread by ``(snapshot, pid)`` and no snapshot's graph is gathered in one
task.  Each layer is checkpointed to the shared checkpoint folder to keep
the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.expressions import seconds_between, utc_date

K = ["instance_id", "snapshot_ts"]
PAIR_COLUMNS = K + ["blocked_pid", "blocked_user", "blocked_query", "blocked_query_start",
                    "blocking_pid", "blocking_user", "blocking_query", "blocking_query_start",
                    "locktype", "relation", "wait_seconds"]


def _side(activity: DataFrame, prefix: str) -> DataFrame:
    return activity.select(*K, F.col("pid").alias(f"{prefix}_pid"), F.col("usename").alias(f"{prefix}_user"),
                           F.col("query").alias(f"{prefix}_query"),
                           F.col("query_start").alias(f"{prefix}_query_start"))


def blocking_pairs(locks: DataFrame, activity: DataFrame) -> DataFrame:
    """Every ungranted lock paired with each live session named in the waiter's ``blocking_pids``.

    The array-membership test is written as an ``explode`` of the distinct
    pids followed by an equi-join on ``(snapshot, pid)``, which Spark plans as
    a hash or sort-merge join instead of a nested loop.  Blockers absent from
    the snapshot's activity give no row; ``wait_seconds`` runs from the
    waiter's query start.
    """
    waiting = locks.where(~F.col("granted")).select(*K, F.col("pid").alias("blocked_pid"), "locktype", "relation")
    blocked = activity.select(*K, F.col("pid").alias("blocked_pid"), F.col("usename").alias("blocked_user"),
                              F.col("query").alias("blocked_query"),
                              F.col("query_start").alias("blocked_query_start"), "blocking_pids") \
        .where(F.size("blocking_pids") > 0)
    edges = waiting.join(blocked, K + ["blocked_pid"]) \
        .withColumn("blocking_pid", F.explode(F.array_distinct("blocking_pids")))
    pairs = edges.join(_side(activity, "blocking"), K + ["blocking_pid"])
    return pairs.withColumn("wait_seconds", seconds_between("blocked_query_start", "snapshot_ts")) \
        .select(*PAIR_COLUMNS)


def blocking_pairs_by_xid(locks: DataFrame, activity: DataFrame) -> DataFrame:
    """Waiting locks paired with other sessions' lock rows on the same transaction id.

    This is the variant found in the monitoring documentation: it misses
    relation locks and pairs waiters with each other.  Kept for comparison
    with :func:`blocking_pairs`.
    """
    xid_locks = locks.where(F.col("transactionid").isNotNull())
    waiting = xid_locks.where(~F.col("granted")).select(
        *K, F.col("pid").alias("blocked_pid"), "transactionid", "locktype", "relation")
    holders = xid_locks.select(*K, F.col("pid").alias("blocking_pid"), "transactionid")
    bl = waiting.join(_side(activity, "blocked"), K + ["blocked_pid"])
    kl = holders.join(_side(activity, "blocking"), K + ["blocking_pid"])
    pairs = bl.join(kl, K + ["transactionid"]).where(F.col("blocked_pid") != F.col("blocking_pid"))
    return pairs.withColumn("wait_seconds", seconds_between("blocked_query_start", "snapshot_ts")) \
        .select(*PAIR_COLUMNS)


def lock_wait_summary(pairs: DataFrame) -> DataFrame:
    """Per instance and UTC day: snapshots with blocking, blocked sessions, pairs and the longest wait.

    Pairs are first reduced to one row per blocked session, so the daily
    grouping handles one row per session instead of one per pair.
    """
    per_session = pairs.withColumn("day", utc_date("snapshot_ts")) \
        .groupBy("instance_id", "day", "snapshot_ts", "blocked_pid") \
        .agg(F.count(F.lit(1)).alias("pairs"), F.max("wait_seconds").alias("max_wait"))
    return per_session.groupBy("instance_id", "day").agg(
        F.countDistinct("snapshot_ts").alias("snapshots_with_blocking"),
        F.count(F.lit(1)).alias("blocked_sessions"),
        F.sum("pairs").alias("pairs"),
        F.max("max_wait").alias("max_wait_seconds"),
    )


def wait_edges(pairs: DataFrame) -> DataFrame:
    """Distinct wait-for edges ``(snapshot, src -> dst)``."""
    return pairs.select(*K, F.col("blocked_pid").alias("src"), F.col("blocking_pid").alias("dst")).distinct()


def blocking_chain_roots(pairs: DataFrame) -> DataFrame:
    """For every blocked session, the heads of its blocking chains and the shortest distance to each.

    A root is a blocker that waits for nobody.  The search runs backwards from
    the roots, one layer per iteration, so it only ever carries
    ``(session, root)`` pairs that belong to the answer.  Sessions whose
    chains end only in cycles give no row.
    """
    edges = wait_edges(pairs).cache()
    sources = edges.select(*K, F.col("src").alias("node")).distinct()
    roots = edges.select(*K, F.col("dst").alias("node")).distinct().join(sources, K + ["node"], "left_anti")
    frontier = roots.select(*K, "node", F.col("node").alias("root"), F.lit(0).alias("hops")).checkpoint()
    found = frontier
    while True:
        step = frontier.join(edges.withColumnRenamed("dst", "node"), K + ["node"]) \
            .select(*K, F.col("src").alias("node"), "root", (F.col("hops") + 1).alias("hops")) \
            .dropDuplicates(K + ["node", "root"]) \
            .join(found, K + ["node", "root"], "left_anti")
        step = step.checkpoint()
        if step.isEmpty():
            break
        found = found.unionByName(step)
        frontier = step
    edges.unpersist()
    return found.where(F.col("hops") > 0).select(
        *K, F.col("node").cast("int").alias("blocked_pid"), F.col("root").cast("int").alias("root_pid"),
        F.col("hops").cast("int").alias("hops"))


def wait_for_cycles(pairs: DataFrame) -> DataFrame:
    """Sessions that wait on themselves through a cycle, grouped by strongly connected set.

    First the graph is trimmed to its cyclic core: edges whose source has no
    incoming edge or whose target has no outgoing edge cannot lie on a cycle
    and are removed until nothing changes.  Reachability is then closed over
    the small core only.  ``group_pid`` is the smallest pid that reaches and is
    reached from a session; ``size`` counts the sessions sharing it.
    """
    core = wait_edges(pairs).checkpoint()
    n = core.count()
    while n:
        has_in = core.select(*K, F.col("dst").alias("src")).distinct()
        has_out = core.select(*K, F.col("src").alias("dst")).distinct()
        trimmed = core.join(has_in, K + ["src"], "left_semi").join(has_out, K + ["dst"], "left_semi").checkpoint()
        m = trimmed.count()
        core = trimmed
        if m == n:
            break
        n = m
    reach = core.select(*K, "src", "dst")
    delta = reach
    while True:
        step = delta.join(core.select(*K, F.col("src").alias("dst"), F.col("dst").alias("next")), K + ["dst"]) \
            .select(*K, "src", F.col("next").alias("dst")).distinct() \
            .join(reach, K + ["src", "dst"], "left_anti").checkpoint()
        if step.isEmpty():
            break
        reach = reach.unionByName(step).checkpoint()
        delta = step
    back = reach.select(*K, F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = reach.join(back, K + ["src", "dst"], "left_semi")
    groups = mutual.groupBy(*K, "src").agg(F.min("dst").alias("group_pid"))
    cyclic = groups.join(mutual.where(F.col("src") == F.col("dst")).select(*K, "src"), K + ["src"], "left_semi")
    sizes = cyclic.groupBy(*K, "group_pid").agg(F.count(F.lit(1)).alias("size"))
    return cyclic.join(sizes, K + ["group_pid"]).select(
        *K, F.col("src").cast("int").alias("pid"), F.col("group_pid").cast("int").alias("group_pid"),
        F.col("size").cast("int").alias("size"))
