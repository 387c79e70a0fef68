"""Registry loads and dashboard documents."""

from __future__ import annotations

import datetime as dt
import json

from fleetlens import jobs
from fleetlens.operators.registry import COLUMNS


def _upload(spark, folder, rows):
    columns = ["table_name", "id", *dict.fromkeys(c for cols in COLUMNS.values() for c in cols)]
    texts = {"name", "lecturer", "address", "first_name", "last_name", "index_number", "gender", "room_number", "type"}
    kinds = {"hire_date": "date", "birth_date": "date", "gpa": "double", "table_name": "string"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string' if c in texts else 'long')}" for c in columns)
    data = [tuple({"table_name": table, "id": key, **fields}.get(c) for c in columns) for table, key, fields in rows]
    spark.createDataFrame(data, schema).write.parquet(f"{folder}/registry_uploads.parquet")


def test_bulk_load_rejects_what_hangs_on_bad_rows_and_continues_the_keys(spark, tmp_path):
    # made-up people and courses
    person = {"first_name": "A", "last_name": "B", "gender": "F"}
    rows = [("program", 7, {"name": "x"}), ("program", 7, {"name": "x"}), ("program", 3, {"name": None}),
            ("program", 9, {"name": "y"}), ("course", 5, {"name": "c"}), ("course", 6, {"name": "c"}),
            ("course", 6, {"name": "other row, same key"}),
            ("student", 1, person | {"program_id": 9}), ("student", 2, person | {"program_id": 3}),
            ("student", 4, person | {"program_id": None}), ("student", 8, person | {"gpa": 5.6}),
            ("enrollment", 1, {"student_id": 4, "course_id": 5}), ("enrollment", 2, {"student_id": 2, "course_id": 5}),
            ("enrollment", 3, {"student_id": 1, "course_id": 6}), ("enrollment", 4, {"student_id": 99, "course_id": 5}),
            ("enrollment", 5, {"student_id": 1, "course_id": None})]
    _upload(spark, tmp_path, rows)
    target = str(tmp_path / "registry")
    for load in range(2):
        got = {(r.table_name, r.old_key): r.new_key for r in jobs.university_bulk_load(spark, str(tmp_path), target).collect()}
        at = 2 * load
        assert got == {
            ("program", 3): None, ("program", 7): at + 1, ("program", 9): at + 2, ("course", 5): load + 1, ("course", 6): None,
            ("student", 1): at + 1, ("student", 2): None, ("student", 4): at + 2, ("student", 8): None,
            ("enrollment", 1): at + 1, ("enrollment", 2): None, ("enrollment", 3): None, ("enrollment", 4): None,
            ("enrollment", 5): at + 2}
    students = spark.read.parquet(f"{target}/student").orderBy("id").collect()
    assert [(r.id, r.program_id) for r in students] == [(1, 2), (2, None), (3, 4), (4, None)]
    enrolled = spark.read.parquet(f"{target}/enrollment").orderBy("id").collect()
    assert [(r.id, r.student_id, r.course_id) for r in enrolled] == [(1, 2, 1), (2, 1, None), (3, 4, 2), (4, 3, None)]


def _exact(row):
    """All values of a row as text, times to the microsecond."""
    times = {c: dt.datetime.fromisoformat(row[c]).replace(tzinfo=None) if isinstance(row[c], str) else row[c]
             for c in ("snapshot_ts", "query_start")}
    return str(sorted((row | times).items()))


def test_dashboard_holds_each_report_at_the_latest_successful_poll(spark, odd, tmp_path):
    out = str(tmp_path / "dashboard")
    got = jobs.dashboard_export(spark, odd, out).collect()
    latest = {r.instance_id: r.last_ok_ts for r in jobs.latest_snapshot(spark, odd).collect() if r.last_ok_ts}
    assert {(r.instance_id, r.snapshot_ts) for r in got} == set(latest.items()) and len(got) == 10 * len(latest)
    sizes, active = jobs.table_sizes(spark, odd).collect(), jobs.active_queries(spark, odd).collect()
    for r in got:
        document = json.loads(r.document)
        assert len(document) == r.row_count
        if r.report == "sizes":
            expected = [s.total_size_bytes for s in sizes if (s.instance_id, s.snapshot_ts) == (r.instance_id, r.snapshot_ts)]
            assert sorted(expected, key=lambda v: -(v or 0)) == sorted((d["total_size_bytes"] for d in document), key=lambda v: -(v or 0))
        if r.report == "active":
            expected = [s.asDict() for s in active if (s.instance_id, s.snapshot_ts) == (r.instance_id, r.snapshot_ts)]
            assert sorted(map(_exact, expected)) == sorted(map(_exact, document))
    assert spark.read.text(out).count() == len(got)
