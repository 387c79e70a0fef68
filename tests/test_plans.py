from __future__ import annotations

import datetime as dt
import json

import pytest

from fleetlens import jobs
from fleetlens.plans import analysis
from fleetlens.plans import analysis_sql as q
from tests.conftest import assert_same_rows

CASES = [
    ("plan_nodes", q.PLAN_NODES_SQL),
    ("graded_plan_nodes", q.GRADED_PLAN_NODES_SQL),
    ("misestimated_nodes", q.MISESTIMATED_NODES_SQL),
    ("compare_plans", q.COMPARE_PLANS_SQL),
    ("plan_report", q.PLAN_REPORT_SQL),
    ("plan_changes", q.PLAN_CHANGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_query_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_query_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def _plans(spark, docs):
    ts = dt.datetime(2026, 3, 2)
    rows = [("i", ts, qid, var, doc) for qid, var, doc in docs]
    return spark.createDataFrame(rows, "instance_id string, snapshot_ts timestamp, queryid bigint, variant string, "
                                       "plan_json string")


def _details(spark, docs):
    good, bad = analysis.split_readable(_plans(spark, docs))
    return analysis.node_details(good), bad


def test_uneven_trees_flatten_in_pre_order(spark):
    tree = {"Node Type": "Hash Join", "Total Cost": 10000.01, "Plans": [
        {"Node Type": "Seq Scan", "Relation Name": "a", "Alias": "x", "Total Cost": 1000,
         "Filter": "(v = 'ünïcode " + "z" * 60 + "')"},
        {"Node Type": "Hash", "Total Cost": 10000, "Plans": [
            {"Node Type": "Index Scan", "Relation Name": "b", "Alias": "b", "Index Name": "b_pk",
             "Plan Rows": 10, "Actual Rows": 31}]}]}
    docs = [(1, "with_index", json.dumps([{"Plan": tree}])), (2, "with_index", json.dumps({"Plan": {}})),
            (3, "with_index", json.dumps([{"Plan": tree}])[:-9]), (4, "with_index", None)]
    details, bad = _details(spark, docs)
    rows = {(r.queryid, r.node_path): r for r in details.collect()}
    assert sorted(rows) == [(1, "0"), (1, "0.0"), (1, "0.1"), (1, "0.1.0"), (2, "0")]
    assert rows[(2, "0")].node_type == "?" and rows[(2, "0")].total_cost == 0.0
    assert sorted(r.queryid for r in bad.collect()) == [3, 4]
    graded = {r.node_path: r for r in analysis.graded_plan_nodes(details).where("queryid = 1").collect()}
    assert [graded[p].severity for p in ("0", "0.0", "0.1")] == ["critical", None, "warn"]
    assert graded["0.0"].label == "Seq Scan on a (x)" and graded["0.1.0"].label == "Index Scan on b [b_pk]"
    assert len(graded["0.0"].condition) == 61 and graded["0.0"].condition.endswith("…")
    mis = [r.node_path for r in analysis.misestimated_nodes(details).collect()]
    assert mis == ["0.1.0"]


def test_compare_plans_verdicts(spark):
    def doc(*types):
        node = {"Node Type": types[0], "Total Cost": 5.0, "Plans": [{"Node Type": t} for t in types[1:]]}
        return json.dumps([{"Plan": node}])

    docs = [(1, "with_index", doc("Nested Loop", "Index Scan")), (1, "without_index", doc("Hash Join", "Seq Scan")),
            (2, "with_index", doc("Bitmap Heap Scan", "Bitmap Index Scan")), (2, "without_index", doc("Seq Scan")),
            (3, "with_index", doc("Index Only Scan")), (3, "without_index", doc("Seq Scan")),
            (4, "with_index", doc("Seq Scan")), (4, "without_index", doc("Seq Scan")),
            (5, "with_index", doc("Sort")), (5, "without_index", doc("Sort")), (6, "with_index", doc("Sort"))]
    details, _ = _details(spark, docs)
    got = {r.queryid: r.verdict for r in analysis.compare_plans(details).collect()}
    assert got == {1: "index_enables_join", 2: "range_access", 3: "index_helps", 4: "no_useful_index", 5: "other"}


def test_only_whole_json_values_are_readable(spark):
    root = '{"Plan": {"Node Type": "Sort", "Node Type": "Limit", "Total Cost": 2}}'
    docs = [(1, "v", root), (2, "v", f" [{root}] "), (3, "v", f"[{root}] trailing"), (4, "v", f"{root}, {root}"),
            (5, "v", f"{root}], [{root}"), (6, "v", root + "}"), (7, "v", ""), (8, "v", "[]"), (9, "v", '{"Plan": 5}'),
            (10, "v", "{'Plan': {}}"), (11, "v", f"[{root}, 7]")]
    details, bad = _details(spark, docs)
    assert sorted((r.queryid, r.node_type, r.total_cost) for r in details.collect()) == [
        (1, "Limit", 2.0), (2, "Limit", 2.0), (11, "Limit", 2.0)]
    assert sorted(r.queryid for r in bad.collect()) == [3, 4, 5, 6, 7, 8, 9, 10]


def test_plan_changes_compare_with_the_last_readable_capture(spark):
    def doc(cost, index):
        return json.dumps({"Plan": {"Node Type": "Index Scan", "Index Name": index, "Total Cost": cost}})

    docs = [doc(1, "a"), doc(2, "a"), "broken", doc(3, "b"), doc(4, None)]
    rows = [("i", dt.datetime(2026, 3, 2, hour), 1, "v", d) for hour, d in enumerate(docs)]
    good, _ = analysis.split_readable(spark.createDataFrame(rows, _plans(spark, [(1, "v", "")]).schema))
    got = [(r.snapshot_ts.hour, r.prev_ts.hour, r.old_cost, r.new_cost, r.lost_indexes, r.gained_indexes)
           for r in analysis.plan_changes(analysis.node_details(good)).orderBy("snapshot_ts").collect()]
    assert got == [(3, 1, 2.0, 3.0, ["a"], ["b"]), (4, 3, 3.0, 4.0, ["b"], [])]
