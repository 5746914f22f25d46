"""Validate and enforce primary key, foreign key, not-null and range constraints."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from freightlens.functions.bands import first_match
from freightlens.operators.frames import union_all
from freightlens.operators.quality import count_orphan_rows
from freightlens.sources.schemas import SOURCE_TABLES, TableSpec
from freightlens.sources.staging import StagingArea

#: Reasons for rejecting a record, in order of precedence.
VIOLATION_TYPES = ("malformed", "null_key", "bad_score", "orphaned", "duplicate_key")


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _lacks_required_value(spec: TableSpec) -> Column:
    return _any_of(col(name).isNull() for name in spec.required)


def _out_of_range(spec: TableSpec) -> Column:
    return _any_of(~col(name).between(*bounds) for name, bounds in spec.ranges.items())


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations per source table and rule. A row can violate multiple rules."""
    return union_all(
        counts.withColumn("table_name", lit(spec.name)).unpivot(
            "table_name", None, "rule", "violations"
        )
        for spec in SOURCE_TABLES.values()
        if spec.primary_key
        for counts in _violation_counts(spec, tables)
    )


def _violation_counts(
    spec: TableSpec, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield one-row DataFrames with a count per rule. Single-table rules share one scan."""
    df = tables[spec.name]
    has_key = ~_any_of(col(name).isNull() for name in spec.primary_key)
    count_exprs = {
        "not_null": count_if(_lacks_required_value(spec)),
        "primary_key": when(has_key, F.count("*") - 1),
    }
    if spec.ranges:
        count_exprs["score_range"] = count_if(_out_of_range(spec))
    yield (
        df.groupBy(*spec.primary_key)
        .agg(*(count.alias(rule) for rule, count in count_exprs.items()))
        .agg(*(zeroifnull(F.sum(rule)).alias(rule) for rule in count_exprs))
    )
    for key, parent in spec.foreign_keys.items():
        yield count_orphan_rows(
            df.filter(col(key).isNotNull()), tables[parent], key, f"fk_{key}"
        )


def enforce_constraints(
    records: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    staging: StagingArea,
) -> tuple[DataFrame, DataFrame]:
    """Split records into valid rows and rejects, with the first violation in ``broken_rule``.

    ``records`` contains the table's columns, a ``record_id`` and a ``reason`` with any parse error.
    ``parents`` holds the tables already loaded, so rejections cascade. Otherwise valid records are
    deduplicated by primary key, keeping the lowest ``record_id``.

    Validation joins only keys and stages the violations, not the raw record text.
    """
    joined, orphan_conditions = records, []
    for key, parent in spec.foreign_keys.items():
        parent_keys = parents[parent].select(col(key).alias(f"known_{key}"))
        joined = joined.join(parent_keys, col(key) == col(f"known_{key}"), "left")
        orphan_conditions.append(col(key).isNotNull() & col(f"known_{key}").isNull())
    broken_rule = first_match(
        [
            (col("reason").isNotNull(), "malformed"),
            (_lacks_required_value(spec), "null_key"),
            (_out_of_range(spec), "bad_score"),
            (_any_of(orphan_conditions), "orphaned"),
        ]
    )
    violations = joined.select(
        "record_id", *spec.primary_key, broken_rule.alias("broken_rule")
    )
    if spec.primary_key:
        check_results = staging.scratch(violations)
        candidates = check_results.filter(col("broken_rule").isNull())
        # Anti-join on record_id, which is evenly distributed, to avoid skew from heavily
        # duplicated primary keys.
        first_ids = candidates.groupBy(*spec.primary_key).agg(
            F.min("record_id").alias("record_id")
        )
        duplicates = candidates.join(first_ids, "record_id", "left_anti")
        violations = check_results.unionByName(
            duplicates.withColumn("broken_rule", lit("duplicate_key"))
        )
    violations = staging.scratch(
        violations.select("record_id", "broken_rule").dropna(subset="broken_rule")
    )
    valid_records = records.join(violations, "record_id", "left_anti").select(
        *spec.columns
    )
    return valid_records, records.drop(*spec.columns).join(violations, "record_id")
