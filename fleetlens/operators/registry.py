"""Loading uploaded rows into the eight tables of a university registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.maintenance import TableRules, constraint_violations
from fleetlens.operators.numbering import number_in_order

#: The columns of each table besides its key ``id``.
COLUMNS = {
    "program": ["name", "student_count", "semester_count"],
    "course": ["name", "ects", "lecturer", "semester"],
    "building": ["name", "address", "build_year", "floor_count"],
    "employee": ["first_name", "last_name", "hire_date"],
    "phd_student": ["first_name", "last_name", "index_number", "start_year", "program_id"],
    "student": ["first_name", "last_name", "birth_date", "gpa", "gender", "program_id"],
    "room": ["room_number", "capacity", "type", "building_id"],
    "enrollment": ["student_id", "course_id"],
}


def registry_rules() -> list[TableRules]:
    """The registry's NOT NULL, length, CHECK, key and foreign-key rules; parents come before their children."""
    gpa, gender = F.col("gpa").between(2.0, 5.5), F.col("gender").isin("M", "F")
    return [
        TableRules("program", ["id"], ["name"], {"name": 100}),
        TableRules("course", ["id"], ["name"], {"name": 100, "lecturer": 50}),
        TableRules("building", ["id"], ["name", "address"], {"name": 100, "address": 255}),
        TableRules("employee", ["id"], [], {"first_name": 50, "last_name": 50}),
        TableRules("phd_student", ["id"], ["first_name", "last_name", "index_number"],
                   {"first_name": 50, "last_name": 50, "index_number": 20}, {}, [("program_id", "program", "id")],
                   ["index_number"]),
        TableRules("student", ["id"], ["first_name", "last_name", "gender"],
                   {"first_name": 16, "last_name": 32, "gender": 1}, {"chk_gpa": gpa, "chk_gender": gender},
                   [("program_id", "program", "id")]),
        TableRules("room", ["id"], ["room_number"], {"room_number": 50, "type": 100}, {},
                   [("building_id", "building", "id")]),
        TableRules("enrollment", ["id"], [], {}, {}, [("student_id", "student", "id"), ("course_id", "course", "id")]),
    ]


def uploaded_tables(uploads: DataFrame) -> dict[str, DataFrame]:
    """The rows of each registry table, exact repeats once."""
    uploads = uploads.distinct().checkpoint()
    return {name: uploads.where(F.col("table_name") == name).select("id", *columns) for name, columns in COLUMNS.items()}


def rejected_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, id, reason`` of all rows that break a rule or refer to a rejected row.

    Parents are settled before their children, so one pass reaches every row
    that hangs on a rejected one.
    """
    rules = registry_rules()
    rejected = constraint_violations(tables, rules).select(
        "table_name", F.get_json_object("row_key", "$.id").cast("long").alias("id"),
        F.col("constraint_name").alias("reason")).distinct().checkpoint()
    for rule in rules:
        for column, parent, _ in rule.foreign_keys:
            gone = rejected.where(F.col("table_name") == parent).select(F.col("id").alias(column)).distinct()
            hit = tables[rule.name].join(gone, column, "left_semi").select(
                F.lit(rule.name).alias("table_name"), "id", F.lit(f"{column} names a rejected row").alias("reason"))
            rejected = rejected.unionByName(hit.distinct())
        if rule.foreign_keys:
            rejected = rejected.checkpoint()
    return rejected


def new_keys(tables: dict[str, DataFrame], rejected: DataFrame, largest: dict[str, int]) -> DataFrame:
    """``table_name, old_key, new_key`` of every uploaded id; ``new_key`` is NULL for rejected ones.

    New keys are consecutive in the order of the old ones and follow the
    ``largest`` key that a table already has.
    """
    ids = None
    for name, table in tables.items():
        part = table.select(F.lit(name).alias("table_name"), F.col("id").alias("old_key")).distinct()
        ids = part if ids is None else ids.unionByName(part)
    bad = rejected.select("table_name", F.col("id").alias("old_key")).distinct()
    accepted = number_in_order(ids.join(bad, ["table_name", "old_key"], "left_anti"), ["table_name", "old_key"], id_col="n")
    before = F.lit(0)
    for name, key in largest.items():
        before = F.when(F.col("table_name") == name, F.lit(key)).otherwise(before)
    first = accepted.groupBy("table_name").agg(F.min("n").alias("first"))
    numbered = accepted.join(first, "table_name").select(
        "table_name", "old_key", (F.col("n") - F.col("first") + 1 + before).cast("long").alias("new_key"))
    return numbered.unionByName(ids.join(bad, ["table_name", "old_key"], "left_semi"), allowMissingColumns=True)


def rekeyed_tables(tables: dict[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
    """The accepted rows of each table with new keys, also where they refer to each other."""
    keys = keys.where("new_key is not null")
    out = {}
    for rule in registry_rules():
        rows = tables[rule.name]
        for column, parent, required in [("id", rule.name, True), *[(c, p, False) for c, p, _ in rule.foreign_keys]]:
            known = keys.where(F.col("table_name") == parent).select(F.col("old_key").alias(column), "new_key")
            rows = rows.join(known, column, "inner" if required else "left").drop(column).withColumnRenamed("new_key", column)
        out[rule.name] = rows.select("id", *COLUMNS[rule.name])
    return out
