"""The university operators on the sample database's three-row seed, plus table maintenance cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import maintenance


@pytest.fixture(scope="module")
def seed(spark):
    program = spark.createDataFrame(
        [(1, "Informatyka Techniczna", 554, 7), (2, "Informatyka Stosowana", 497, 7), (3, "Telekomunikacja", 512, 7)],
        "id int, name string, student_count bigint, semester_count int")
    student = spark.createDataFrame(
        [(123456, "Jan", "Kowalski", dt.date(1995, 5, 10), Decimal("4.5"), "M", 1),
         (234567, "Anna", "Nowak", dt.date(1998, 9, 15), Decimal("4.2"), "F", 2),
         (345678, "Piotr", "Wiśniewski", dt.date(1997, 3, 25), Decimal("3.8"), "M", 3)],
        "index_number bigint, first_name string, last_name string, birth_date date, gpa decimal(2,1), "
        "gender string, program_id int")
    building = spark.createDataFrame(
        [(1, "Technopolis", "ul. Janiszewskiego 15", 2020, 5), (2, "C5", "ul. Janiszewskiego 21", 2007, 3),
         (3, "D-21", "ul. Janiszewskiego 34", 2015, 6)],
        "id int, name string, address string, build_year int, floor_count int")
    room = spark.createDataFrame(
        [(1, "32", 35, "Cwiczeniowa", 1), (2, "24", 16, "Laboratoryjna", 1), (3, "135", 200, "Wykladowa", 1)],
        "id int, room_number string, capacity int, type string, building_id int")
    course = spark.createDataFrame(
        [(1, "Teoria Systemów", 3, None, None), (2, "Bazy danych", 4, None, None),
         (3, "Architektura komputerów", 5, None, None)],
        "id bigint, name string, ects int, lecturer string, semester int")
    enrollment = spark.createDataFrame([(1, 123456, 1), (2, 234567, 2), (3, 345678, 3)],
                                       "id bigint, student_id bigint, course_id bigint")
    employee = spark.createDataFrame(
        [(1, "Mariusz", "Potylica", dt.date(2023, 1, 1)), (2, None, "Grzyb", dt.date(2023, 1, 1))],
        "id bigint, first_name string, last_name string, hire_date date")
    return dict(program=program, student=student, building=building, room=room, course=course,
                enrollment=enrollment, employee=employee)


def test_constraint_violations_on_seed(spark, seed):
    tables = dict(seed)
    rules = [maintenance.TableRules("student", ["index_number"], ["first_name"], {"first_name": 16},
                                    {"chk_gpa": (F.col("gpa") >= 2.0) & (F.col("gpa") <= 5.5)},
                                    [("program_id", "program", "id")])]
    assert maintenance.constraint_violations(tables, rules).count() == 0
    # an added student in a program that does not exist, with an out-of-range grade and a repeated key
    bad = spark.createDataFrame([(123456, "Made-up-student-name", "X", None, Decimal("1.5"), "M", 5)],
                                seed["student"].schema)
    tables["student"] = seed["student"].unionByName(bad)
    kinds = sorted(r.kind for r in maintenance.constraint_violations(tables, rules).collect())
    assert kinds == ["check", "foreign_key", "length", "primary_key", "primary_key"]


def test_count_deltas_keep_untouched_nulls(spark):
    program = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", 5)],
                                    "id int, name string, student_count bigint")
    changes = spark.createDataFrame([("INSERT", 1), ("DELETE", 1), ("UPDATE", 3), ("DELETE", 3), ("INSERT", 9)],
                                    "op string, program_id int")
    out = maintenance.apply_count_deltas(program, maintenance.count_deltas(changes, "program_id"), "id",
                                         "student_count", "program_id")
    assert {r.id: r.student_count for r in out.collect()} == {1: 0, 2: None, 3: 4}


def test_update_where_null_predicate_keeps_row(spark):
    df = spark.createDataFrame([(1, 3, 5), (2, None, 5), (3, 2, 5)], "id int, semester int, ects int")
    out = maintenance.update_where(df, F.col("semester") == 3, {"ects": F.col("ects") + 1})
    assert {r.id: r.ects for r in out.collect()} == {1: 6, 2: 5, 3: 5}


def test_insert_missing_and_assign_keys(spark):
    target = spark.createDataFrame([(1, "x"), (3, "y")], "id bigint, value string")
    rows = spark.createDataFrame([(3, "z"), (4, "w"), (4, "w2")], "id bigint, value string")
    merged = maintenance.insert_missing(target, rows, ["id"], ["value"])
    assert sorted((r.id, r.value) for r in merged.collect()) == [(1, "x"), (3, "y"), (4, "w")]
    new = spark.createDataFrame([("a",), ("b",), ("c",)], "value string")
    keyed = maintenance.assign_keys(new, target, "id", ["value"], step=2)
    assert sorted((r.value, r.id) for r in keyed.collect()) == [("a", 5), ("b", 7), ("c", 9)]


def test_audit_log_uses_old_key_for_deletes(spark):
    t0 = dt.datetime(2026, 3, 2)
    changes = spark.createDataFrame(
        [("INSERT", None, (7,), t0), ("UPDATE", (7,), (8,), t0 + dt.timedelta(seconds=1)),
         ("DELETE", (8,), None, t0 + dt.timedelta(seconds=2))],
        "op string, before struct<id:bigint>, after struct<id:bigint>, changed_at timestamp")
    rows = maintenance.audit_log(changes, ["changed_at"]).orderBy("id").collect()
    assert [(r.id, r.employee_id, r.operation) for r in rows] == [(1, 7, "INSERT"), (2, 8, "UPDATE"), (3, 8, "DELETE")]
