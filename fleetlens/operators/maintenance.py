"""Table maintenance as DataFrame jobs: audit trails, counter upkeep, updates, inserts, keys and constraints.

Plain Parquet has no UPDATE or triggers, so every operation returns the new
state of a table as a DataFrame; the streaming variants in
:mod:`fleetlens.streaming.tables` apply the same functions per micro-batch.

A *change table* has columns ``op`` ('INSERT', 'UPDATE' or 'DELETE'),
``before`` and ``after`` (structs of the row, NULL where absent) and
``changed_at``, as a row trigger sees them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.numbering import number_in_order


def audit_rows(changes: DataFrame, key: str = "id") -> DataFrame:
    """One audit row per change: the new key for inserts and updates, the old key for deletes."""
    changed = F.when(F.col("op") == "DELETE", F.col(f"before.{key}")).otherwise(F.col(f"after.{key}"))
    return changes.where(F.col("op").isin("INSERT", "UPDATE", "DELETE")).withColumn("_changed", changed)


def audit_log(changes: DataFrame, order: list[str], start: int | Column = 1, key: str = "id",
              subject: str = "employee_id") -> DataFrame:
    """The audit trail: serial ``id`` in ``order`` (change time first), changed key, operation and time."""
    rows = audit_rows(changes, key).select("_changed", "op", "changed_at", *[c for c in order if c != "changed_at"])
    numbered = number_in_order(rows, order, start)
    return numbered.select("id", F.col("_changed").cast("bigint").alias(subject),
                           F.col("op").alias("operation"), F.col("changed_at"))


def count_deltas(changes: DataFrame, group_key: str) -> DataFrame:
    """Net +1 per insert and -1 per delete for every ``group_key`` touched by one of them; updates count 0."""
    delta = F.when(F.col("op") == "INSERT", 1).when(F.col("op") == "DELETE", -1)
    touched = changes.withColumn("_d", delta).where(F.col("_d").isNotNull())
    return touched.groupBy(group_key).agg(F.sum("_d").alias("delta"))


def apply_count_deltas(table: DataFrame, deltas: DataFrame, key: str, count_col: str, group_key: str) -> DataFrame:
    """``count = coalesce(count, 0) + delta`` for keys with deltas; other rows keep their value, NULL included.

    Deltas naming no existing row are ignored; counts may go negative.
    """
    d = deltas.select(F.col(group_key).alias(key), "delta")
    joined = table.join(d, key, "left")
    new = F.when(F.col("delta").isNull(), F.col(count_col)).otherwise(F.coalesce(F.col(count_col), F.lit(0))
                                                                       + F.col("delta"))
    return joined.withColumn(count_col, new.cast("bigint")).select(*table.columns)


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE ... SET col = expr WHERE predicate``: new values computed from the old row.

    A NULL predicate leaves the row unchanged, as in SQL.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, e).otherwise(F.col(c)).cast(df.schema[c].dataType)
                           for c, e in assignments.items()})


def insert_missing(target: DataFrame, rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: add rows whose key is not in the target, the first per key by ``order``."""
    first = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    fresh = rows.withColumn("_place", first).where("_place = 1").join(target.select(*key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def assign_keys(rows: DataFrame, target: DataFrame, key: str, order: list[str], step: int = 1) -> DataFrame:
    """Give new rows consecutive keys after the target's largest (0 when empty), ``step`` apart."""
    base = target.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).scalar()
    numbered = number_in_order(rows.drop(key) if key in rows.columns else rows, order, 0, "_n")
    return numbered.withColumn(key, (base + (F.col("_n") + 1) * step).cast("bigint")).drop("_n")


def add_columns(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of an older layout read together with rows that have added columns; missing ones are NULL."""
    return new.unionByName(old, allowMissingColumns=True).select(*new.columns)


def read_evolved(spark, paths: list[str]) -> DataFrame:
    """Read Parquet folders written with older and newer layouts of one table as one table."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


@dataclass(frozen=True)
class TableRules:
    """Integrity rules of one table: key, NOT NULL and length limits, CHECKs and foreign keys."""

    name: str
    key: list[str]
    not_null: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    checks: dict[str, Column] = field(default_factory=dict)
    foreign_keys: list[tuple[str, str, str]] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)


VIOLATION_COLUMNS = ["table_name", "constraint_name", "kind", "row_key", "detail"]


def _violations(df: DataFrame, rules: TableRules, kind: str, name: str, detail: Column) -> DataFrame:
    key = F.to_json(F.struct(*[F.col(k) for k in rules.key]), {"ignoreNullFields": "false"})
    return df.select(F.lit(rules.name).alias("table_name"), F.lit(name).alias("constraint_name"),
                     F.lit(kind).alias("kind"), key.alias("row_key"), detail.cast("string").alias("detail"))


def _broken_row_rules(df: DataFrame, rules: TableRules) -> DataFrame:
    """NOT NULL, length and CHECK violations of every row."""
    tests = [(F.col(c).isNull(), f"{c}_not_null", "not_null", F.lit(c)) for c in rules.key + rules.not_null]
    tests += [(F.length(c) > n, f"{c}_length", "length", F.concat(F.lit(f"{c}: "), F.length(c).cast("string"), F.lit(f" > {n}")))
              for c, n in rules.max_length.items()]
    tests += [(~cond, name, "check", F.lit(name)) for name, cond in rules.checks.items()]
    broken = F.array(*[F.when(test, F.struct(F.lit(name).alias("constraint_name"), F.lit(kind).alias("kind"), detail.alias("detail")))
                       for test, name, kind, detail in tests])
    key = F.to_json(F.struct(*rules.key), {"ignoreNullFields": "false"})
    return df.select(key.alias("row_key"), F.inline(F.filter(broken, lambda b: b.isNotNull()))) \
        .select(F.lit(rules.name).alias("table_name"), "constraint_name", "kind", "row_key", "detail")


def constraint_violations(tables: dict[str, DataFrame], rules: list[TableRules]) -> DataFrame:
    """Every row breaking NOT NULL, length, CHECK, primary/unique key or foreign-key rules.

    A NULL passes CHECK and foreign keys, as in SQL.  All rules that a single
    row can break are tested in one pass over its table.  Key rules group by
    the key (partial aggregation); foreign keys are anti joins against the
    parent's distinct keys.
    """
    parts = []
    for r in rules:
        df = tables[r.name]
        parts.append(_broken_row_rules(df, r))
        for cols, kind in ((r.key, "primary_key"), (r.unique, "unique")):
            if not cols:
                continue
            present = F.lit(True)
            for c in cols:
                present = present & F.col(c).isNotNull()
            dup = df.where(present) \
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            bad = df.join(dup.select(*cols), cols, "left_semi")
            parts.append(_violations(bad, r, kind, f"{'_'.join(cols)}_{kind}",
                                     F.concat(F.lit(f"{','.join(cols)} repeated"))))
        for col, parent, parent_col in r.foreign_keys:
            keys = tables[parent].select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
            bad = df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
            parts.append(_violations(bad, r, "foreign_key", f"{col}_fkey",
                                     F.concat(F.lit(f"{col} -> {parent}.{parent_col}: "), F.col(col).cast("string"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
