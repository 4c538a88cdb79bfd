"""Data checks: each returns its violations, so an empty result is a pass.

``run_checks`` evaluates many checks of one model together: every row-level
check (NULLs, allowed values, ranges, references) becomes one conditional count
inside a single aggregation, so a model is scanned once for all of them, and each
uniqueness check is one grouped count over rows dealt out by their key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions.partitions import spread_by


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur in two or more rows, with their counts."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_values(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Non-NULL values outside the allowed set, with their counts. Comparison is exact."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    )


def _outside(col: Column, lo: object | None, hi: object | None) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (col < F.lit(lo))
    if hi is not None:
        cond = cond | (col > F.lit(hi))
    return col.isNotNull() & cond


def check_range(df: DataFrame, col: str, lo: object | None = None, hi: object | None = None) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside the inclusive bounds; either bound may be omitted."""
    return df.where(_outside(F.col(col), lo, hi))


def check_references(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``key`` in the parent.

    A left anti join never multiplies child rows, however often a parent key repeats.
    """
    parent_keys = parent.select(F.col(key).alias("_parent_key"))
    return child.where(F.col(col).isNotNull()).join(
        parent_keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def check_unique_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` held by two or more rows; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_totals(left: DataFrame, left_total: Column, right: DataFrame, right_total: Column,
                 names: tuple[str, str] = ("left_total", "right_total")) -> DataFrame:
    """One row with both totals when both are non-NULL and differ, else no rows.

    Each side is a global aggregate (one row); the two rows are brought together by
    a tagged union and a second one-row aggregate rather than a cross join.
    """
    a, b = names
    sides = left.agg(left_total.cast("bigint").alias("_v")).withColumn("_side", F.lit(0)).unionByName(
        right.agg(right_total.cast("bigint").alias("_v")).withColumn("_side", F.lit(1))
    )
    both = sides.agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias(a),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias(b),
    )
    return both.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))


def check_group_complete(df: DataFrame, keys: Sequence[str], col: str, expected: int,
                         name: str = "distinct_values") -> DataFrame:
    """Groups whose number of distinct non-NULL ``col`` values is not ``expected``."""
    return (
        df.groupBy(*keys).agg(F.count_distinct(col).alias(name))
        .where(F.col(name) != F.lit(expected))
    )


# ---------------------------------------------------------------------------
# Fused evaluation of a model's checks into report rows.

@dataclass(frozen=True)
class Check:
    """One check of a model; ``kind`` is not_null, values, range, reference or unique."""

    name: str
    kind: str
    columns: tuple[str, ...]
    values: tuple[object, ...] = ()
    lo: object | None = None
    hi: object | None = None
    parent: DataFrame | None = field(default=None, compare=False)
    parent_key: str | None = None


def not_null(name: str, col: str) -> Check:
    return Check(name, "not_null", (col,))


def accepted_values(name: str, col: str, values: Sequence[object]) -> Check:
    return Check(name, "values", (col,), values=tuple(values))


def in_range(name: str, col: str, lo: object | None = None, hi: object | None = None) -> Check:
    return Check(name, "range", (col,), lo=lo, hi=hi)


def references(name: str, col: str, parent: DataFrame, key: str) -> Check:
    return Check(name, "reference", (col,), parent=parent, parent_key=key)


def unique(name: str, *cols: str) -> Check:
    """Rows whose key occurs more than once; a single-column key ignores NULL keys."""
    return Check(name, "unique", tuple(cols))


def key(prefix: str, col: str) -> list[Check]:
    """A primary key: unique and not NULL (two checks)."""
    return [unique(f"{prefix}_{col}_unique", col), not_null(f"{prefix}_{col}_not_null", col)]


def _report_rows(model: str, counts: DataFrame, names: list[str]) -> DataFrame:
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(f"`{n}`").cast("bigint").alias("violations"))
        for n in names
    ])))
    return stacked.select(
        F.lit(model).alias("model"), "check_name", "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def run_checks(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One report row per check: model, check_name, violations (offending rows), passed."""
    parts: list[DataFrame] = []
    row_level = [c for c in checks if c.kind in ("not_null", "values", "range", "reference")]
    if row_level:
        flagged = df
        conds = []
        for i, c in enumerate(row_level):
            col = F.col(c.columns[0])
            if c.kind == "not_null":
                conds.append(col.isNull())
            elif c.kind == "values":
                conds.append(col.isNotNull() & ~col.isin(list(c.values)))
            elif c.kind == "range":
                conds.append(_outside(col, c.lo, c.hi))
            else:
                flag = f"_ref{i}"
                keys = c.parent.select(F.col(c.parent_key).alias(f"_key{i}")).distinct().withColumn(flag, F.lit(True))
                flagged = flagged.join(keys, col == F.col(f"_key{i}"), "left")
                conds.append(col.isNotNull() & F.col(flag).isNull())
        counts = flagged.agg(*[F.count_if(cond).alias(c.name) for cond, c in zip(conds, row_level)])
        parts.append(_report_rows(model, counts, [c.name for c in row_level]))
    for c in checks:
        if c.kind != "unique":
            continue
        grouped = df
        if len(c.columns) == 1:
            grouped = grouped.where(F.col(c.columns[0]).isNotNull())
        per_key = spread_by(grouped.select(*c.columns), *c.columns).groupBy(*c.columns).agg(F.count(F.lit(1)).alias("_n"))
        counts = per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias(c.name))
        parts.append(_report_rows(model, counts, [c.name]))
    return reduce(DataFrame.unionByName, parts)


def violations_row(model: str, name: str, violations: DataFrame) -> DataFrame:
    """A report row for a check given as its violations DataFrame (counted rows)."""
    counts = violations.agg(F.count(F.lit(1)).alias(name))
    return _report_rows(model, counts, [name])
