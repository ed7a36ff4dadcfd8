"""Declarative data-quality rules.

A rule names a column and a check; ``run_checks`` evaluates a list of rules
on one DataFrame and returns one row per rule with its failure count:

* ``not_null``         rows where the column is NULL;
* ``unique``           distinct non-NULL values found in more than one row;
* ``accepted_values``  distinct non-NULL values outside the accepted list;
* ``relationships``    rows whose non-NULL value is absent from a parent
                       column.

All ``not_null`` rules of a table share one aggregate pass, and so do all
``accepted_values`` rules, of which only violating values are shuffled; each
``unique`` rule is one grouped count and each
``relationships`` rule one anti join.  Failures are reported, never raised.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["model", "column_name", "rule", "failures"]


@dataclass(frozen=True)
class Rule:
    column: str
    rule: str
    values: tuple = ()
    parent: DataFrame | None = field(default=None, compare=False)
    parent_column: str | None = None


def not_null(*cols: str) -> list[Rule]:
    return [Rule(c, "not_null") for c in cols]


def unique(*cols: str) -> list[Rule]:
    return [Rule(c, "unique") for c in cols]


def accepted_values(col: str, values) -> Rule:
    return Rule(col, "accepted_values", tuple(values))


def relationships(col: str, parent: DataFrame, parent_column: str) -> Rule:
    return Rule(col, "relationships", parent=parent, parent_column=parent_column)


def _row(spark, model: str, rule: Rule, failures) -> DataFrame:
    return failures.select(
        F.lit(model).alias("model"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.rule).alias("rule"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def _rows(model: str, rules: list[Rule], counts: DataFrame) -> DataFrame:
    """One row per rule from the single row ``f0, f1, ...`` of failure counts."""
    rows = [
        F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"), F.col(f"f{i}").cast("bigint").alias("failures"))
        for i, r in enumerate(rules)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select(F.lit(model).alias("model"), "r.column_name", "r.rule", "r.failures")


def run_checks(df: DataFrame, model: str, rules: list[Rule]) -> DataFrame:
    """One row ``(model, column_name, rule, failures)`` per rule."""
    spark = df.sparkSession
    parts: list[DataFrame] = []
    required = [r for r in rules if r.rule == "not_null"]
    if required:
        parts.append(_rows(model, required, df.agg(*[F.count_if(F.col(r.column).isNull()).alias(f"f{i}") for i, r in enumerate(required)])))
    listed = [r for r in rules if r.rule == "accepted_values"]
    if listed:
        outside = [
            F.when(~F.col(r.column).isin(list(r.values)), F.struct(F.lit(i).alias("i"), F.col(r.column).cast("string").alias("v")))
            for i, r in enumerate(listed)
        ]
        found = df.select(F.explode(F.array_compact(F.array(*outside))).alias("o")).distinct()
        parts.append(_rows(model, listed, found.agg(*[F.count_if(F.col("o.i") == i).alias(f"f{i}") for i in range(len(listed))])))
    for r in rules:
        c = F.col(r.column)
        if r.rule == "unique":
            dup = (
                df.where(c.isNotNull())
                .groupBy(c.alias("v"))
                .count()
                .where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("failures"))
            )
            parts.append(_row(spark, model, r, dup))
        elif r.rule == "relationships":
            keys = r.parent.select(F.col(r.parent_column).alias("_parent_key")).distinct()
            missing = (
                df.where(c.isNotNull())
                .join(keys, c == F.col("_parent_key"), "left_anti")
                .agg(F.count(F.lit(1)).alias("failures"))
            )
            parts.append(_row(spark, model, r, missing))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)
