"""SQL text fragments for the DuckDB statements that restate the reports.

The statements (``*_SQL`` constants beside each operator module) run over
the raw capture tables registered as views under their table names; they
state what each report returns in plain SQL, with integer arithmetic where
the report rounds exact decimals.
"""

from __future__ import annotations


def pct_sql(num: str, den: str, digits: int) -> str:
    """``100 * num / den`` rounded half up to ``digits`` decimals, in integer arithmetic."""
    scale = 10 ** digits
    return (f"(((({2 * 100 * scale})::HUGEINT * ({num}) + ({den})) // (2 * ({den})::HUGEINT))::DOUBLE"
            f" / {float(scale)})")


def pretty_sql(b: str) -> str:
    """Server-style size text of a byte count."""
    h = f"(({b}) // 512)"
    parts = [f"WHEN ({b}) IS NULL THEN NULL", f"WHEN ({b}) < 10240 THEN CAST(({b}) AS VARCHAR) || ' bytes'"]
    for step, unit in enumerate(("kB", "MB", "GB", "TB")):
        hs = f"({h} // {1024 ** step})"
        parts.append(f"WHEN {hs} < 20479 THEN CAST(({hs} + 1) // 2 AS VARCHAR) || ' {unit}'")
    hs = f"({h} // {1024 ** 4})"
    parts.append(f"ELSE CAST(({hs} + 1) // 2 AS VARCHAR) || ' PB'")
    return "(CASE " + " ".join(parts) + " END)"


def round_seconds_sql(start: str, end: str) -> str:
    """Seconds from ``start`` to ``end`` rounded half away from zero."""
    d = f"(epoch_us({end}) - epoch_us({start}))"
    return (f"(CASE WHEN {d} >= 0 THEN ({d} + 500000) // 1000000 "
            f"ELSE -((-{d} + 500000) // 1000000) END)")


def utc_day_sql(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"
