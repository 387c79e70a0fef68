"""Analysis of captured query plans (EXPLAIN output in JSON), many plans at a time.

A ``plan_json`` that is not valid JSON as a whole, or that has no ``Plan``
object at ``[0].Plan`` or ``.Plan``, is unreadable and set aside.  Trees are
flattened level by level, for all captures at once: a node's fields are read
when it is reached, and only the texts of its ``Plans`` go on to the next,
checkpointed level.  Iterations equal the depth of the deepest tree, not the
number of plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLAN_KEY = ["instance_id", "snapshot_ts", "queryid", "variant"]
NODE_KEY = PLAN_KEY + ["node_path"]
CONDITION_KEYS = ("Filter", "Join Filter", "Hash Cond", "Index Cond")
TEXT_KEYS = {"Schema": "schema_name", "Relation Name": "relation_name", "Alias": "alias", "Index Name": "index_name"}
COST_KEYS = {"Startup Cost": "startup_cost", "Total Cost": "total_cost", "Plan Rows": "plan_rows"}
ACTUAL_KEYS = {"Actual Rows": "actual_rows", "Actual Total Time": "actual_total_time"}
_NODE_SCHEMA = ", ".join(f"`{k}` string" for k in ("Node Type", *COST_KEYS, *ACTUAL_KEYS, *TEXT_KEYS, *CONDITION_KEYS)) \
    + ", `Plans` array<string>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_value(text: Column) -> Column:
    """``text`` if it is one JSON value with nothing after it, else NULL.

    The parser stops at the end of a value.  Text that closes an array early
    does not close an object, so what is valid inside both is a single value.
    """
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    in_object = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string", _STRICT)["value"]
    return F.when((F.size(in_array) == 1) & in_object.isNotNull(), F.ltrim(in_object))


def _object(text: Column) -> Column:
    return F.when(text.startswith("{"), text)


def plan_roots(plans: DataFrame) -> DataFrame:
    """Every capture with the JSON text of its root node, NULL when the capture is unreadable."""
    doc = _only_value(F.col("plan_json"))
    holder = F.when(doc.startswith("["), F.get(F.from_json(doc, "array<string>", _STRICT), F.lit(0))).otherwise(doc)
    root = _object(F.from_json(_object(holder), "Plan string", _STRICT)["Plan"])
    return plans.select(*PLAN_KEY, "plan_json", root.alias("node"))


def split_readable(plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable captures with their root, unreadable capture rows with their original columns)."""
    roots = plan_roots(plans)
    return roots.where(F.col("node").isNotNull()), roots.where(F.col("node").isNull()).drop("node")


def _read_nodes(level: DataFrame) -> DataFrame:
    """Typed fields of the nodes of one level, and the texts of their children."""
    n = F.col("_n")
    condition = F.coalesce(*[F.when(n[k] != "", n[k]) for k in CONDITION_KEYS])
    return level.withColumn("_n", F.from_json("node", _NODE_SCHEMA, _STRICT)).select(
        *NODE_KEY, "depth", F.coalesce(n["Node Type"], F.lit("?")).alias("node_type"),
        *[F.coalesce(n[k].try_cast("double"), F.lit(0.0)).alias(c) for k, c in COST_KEYS.items()],
        *[n[k].try_cast("double").alias(c) for k, c in ACTUAL_KEYS.items()],
        *[n[k].alias(c) for k, c in TEXT_KEYS.items()],
        n["Filter"].alias("filter_text"), condition.alias("condition_text"), n["Plans"].alias("children")).checkpoint()


def node_details(roots: DataFrame) -> DataFrame:
    """One row per plan node: pre-order path (``0``, ``0.1``, ...), depth, typed fields and condition text."""
    level = _read_nodes(roots.select(*PLAN_KEY, F.lit("0").alias("node_path"), F.lit(0).alias("depth"), "node"))
    out = level.drop("children")
    while True:
        level = _read_nodes(
            level.select(*NODE_KEY, "depth", F.posexplode("children").alias("pos", "node"))
            .where(F.col("node").startswith("{"))
            .select(*PLAN_KEY, F.concat_ws(".", "node_path", F.col("pos").cast("string")).alias("node_path"),
                    (F.col("depth") + 1).alias("depth"), "node"))
        if level.isEmpty():
            return out
        out = out.unionByName(level.drop("children"))


NODE_COLUMNS = NODE_KEY + ["depth", "node_type", "startup_cost", "total_cost", "plan_rows", "actual_rows",
                           "actual_total_time", "relation_name", "alias", "index_name"]


def plan_nodes(details: DataFrame) -> DataFrame:
    """The flattened nodes with path, depth, costs, row estimates and actuals."""
    return details.select(*NODE_COLUMNS)


def _severity() -> Column:
    return F.when(F.col("total_cost") > 10000, "critical").when(F.col("total_cost") > 1000, "warn")


def _misestimate() -> Column:
    """Relative error of the row estimate; NULL without an actual count."""
    estimate = F.when(F.col("plan_rows") == 0, F.lit(1.0)).otherwise(F.col("plan_rows"))
    return F.abs(F.col("actual_rows") - F.col("plan_rows")) / estimate


def graded_plan_nodes(details: DataFrame, condition_width: int = 60) -> DataFrame:
    """Cost grade, operator class, display label and shortened condition of every node."""
    t = F.col("node_type")
    node_class = (F.when(t.contains("Join") | t.contains("Loop"), "join").when(t.contains("Scan"), "scan")
                  .when(t.contains("Sort") | t.contains("Aggregate"), "sort"))
    rel, alias, idx = F.col("relation_name"), F.col("alias"), F.col("index_name")
    label = F.concat(
        t,
        F.when(rel.isNotNull(), F.concat(F.lit(" on "), rel)).otherwise(F.lit("")),
        F.when(alias.isNotNull() & ~alias.eqNullSafe(rel), F.concat(F.lit(" ("), alias, F.lit(")")))
         .otherwise(F.lit("")),
        F.when(idx.isNotNull(), F.concat(F.lit(" ["), idx, F.lit("]"))).otherwise(F.lit("")))
    c = F.col("condition_text")
    condition = F.when(F.length(c) > condition_width,
                       F.concat(F.substring(c, 1, condition_width), F.lit("…"))).otherwise(c)
    return details.select(*NODE_KEY, _severity().alias("severity"), node_class.alias("node_class"),
                          label.alias("label"), condition.alias("condition"))


def misestimated_nodes(details: DataFrame, factor: float = 2.0) -> DataFrame:
    """Nodes whose actual row count is more than ``factor`` times off the estimate (relative error)."""
    return details.withColumn("misestimate", _misestimate()) \
        .where(F.col("misestimate") > factor) \
        .select(*NODE_KEY, "node_type", "plan_rows", "actual_rows", "misestimate")


def compare_plans(details: DataFrame) -> DataFrame:
    """Pair each statement's plan with and without index scans and name what the index changes.

    Verdicts, first match wins: index_enables_join (Nested Loop with the index,
    Hash Join without), range_access (Bitmap Index Scan vs Seq Scan),
    index_helps (Index Scan or Index Only Scan vs Seq Scan), no_useful_index
    (Seq Scan in both), else other.
    """
    t = F.col("node_type")
    per_variant = details.groupBy(*PLAN_KEY).agg(
        F.bool_or(t == "Nested Loop").alias("nl"), F.bool_or(t == "Hash Join").alias("hj"),
        F.bool_or(t == "Bitmap Index Scan").alias("bis"), F.bool_or(t == "Seq Scan").alias("seq"),
        F.bool_or(t.isin("Index Scan", "Index Only Scan")).alias("idx"),
        F.max(F.when(F.col("node_path") == "0", F.col("total_cost"))).alias("root_cost"))
    key = ["instance_id", "snapshot_ts", "queryid"]
    w = per_variant.where(F.col("variant") == "with_index").select(
        *key, *[F.col(c).alias(f"w_{c}") for c in ("nl", "hj", "bis", "seq", "idx", "root_cost")])
    o = per_variant.where(F.col("variant") == "without_index").select(
        *key, *[F.col(c).alias(f"o_{c}") for c in ("nl", "hj", "bis", "seq", "idx", "root_cost")])
    verdict = (F.when(F.col("w_nl") & F.col("o_hj"), "index_enables_join")
               .when(F.col("w_bis") & F.col("o_seq"), "range_access")
               .when(F.col("w_idx") & F.col("o_seq"), "index_helps")
               .when(F.col("w_seq") & F.col("o_seq"), "no_useful_index")
               .otherwise("other"))
    return w.join(o, key).select(*key, verdict.alias("verdict"), F.col("w_root_cost").alias("with_cost"),
                                 F.col("o_root_cost").alias("without_cost"))


def plan_report(plans: DataFrame, details: DataFrame, factor: float = 2.0) -> DataFrame:
    """One row per capture: readable or not, and for readable ones size, depth, root cost and counts."""
    nodes = details.groupBy(*PLAN_KEY).agg(
        F.count(F.lit(1)).alias("nodes"), F.max("depth").alias("max_depth"),
        F.max(F.when(F.col("node_path") == "0", F.col("total_cost"))).alias("root_cost"),
        F.count_if(_severity() == "critical").alias("critical_nodes"),
        F.count_if(_severity() == "warn").alias("warn_nodes"),
        F.count_if(_misestimate() > factor).alias("misestimated"))
    return plans.select(*PLAN_KEY).join(nodes, PLAN_KEY, "left").select(
        *PLAN_KEY, F.col("nodes").isNotNull().alias("readable"), "nodes", "max_depth", "root_cost", "critical_nodes",
        "warn_nodes", "misestimated")


def plan_changes(details: DataFrame) -> DataFrame:
    """Captures whose plan has another shape than the statement's previous readable capture of that variant.

    The shape is the set of nodes with their place, type, relation and index;
    costs, row counts and conditions do not matter.
    """
    node = F.struct("node_path", "node_type", "relation_name", "index_name")
    captures = details.groupBy(*PLAN_KEY).agg(
        F.sort_array(F.collect_set(node)).alias("shape"), F.sort_array(F.collect_set("index_name")).alias("indexes"),
        F.max(F.when(F.col("node_path") == "0", F.col("total_cost"))).alias("new_cost"))
    before = F.lag(F.struct("snapshot_ts", "shape", "indexes", "new_cost")).over(
        Window.partitionBy("instance_id", "queryid", "variant").orderBy("snapshot_ts"))
    changed = captures.withColumn("prev", before).where(F.col("prev.shape") != F.col("shape"))
    return changed.select(
        *PLAN_KEY, F.col("prev.snapshot_ts").alias("prev_ts"), F.col("prev.new_cost").alias("old_cost"), "new_cost",
        F.array_except("prev.indexes", "indexes").alias("lost_indexes"),
        F.array_except("indexes", "prev.indexes").alias("gained_indexes"))
