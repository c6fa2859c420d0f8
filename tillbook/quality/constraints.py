"""Set-based checks of declared constraints on unvalidated tables.

Each check returns `table_name`, `rule`, `row_key` (the offending ID or value, as a string) and `n_rows`.
The result is empty if there are no violations.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, count, explode, lit, when

from tillbook.functions.parsing import parse_error_reason
from tillbook.model import (
    ALL_TABLES,
    FACT_TABLES,
    FULL,
    STAGING_TABLES,
    MASTER_TABLES,
    Profile,
    Table,
    Tables,
    is_staged_as_text,
)
from tillbook.operators.grouping import aggregate, compute_with_small_splits
from tillbook.operators.joins import union_by_name
from tillbook.quality.screening import (
    Violations,
    any_violation,
    foreign_key_violations,
    rule_violations,
    not_null_violations,
    length_violations,
)


def _find_violations(df: DataFrame, table: Table, violations: Violations) -> DataFrame:
    """Return one row per input row and violated rule, using a single scan with predicate pushdown."""
    violated_rules = array(
        *(when(condition, rule) for rule, condition in violations.items())
    )
    exploded_df = df.where(any_violation(violations)).select(
        lit(table.name).alias("table_name"),
        explode(violated_rules).alias("rule"),
        col(table.key).cast("string").alias("row_key"),
    )
    return exploded_df.where("rule IS NOT NULL")


def _count_violations(violation_dfs: Iterable[DataFrame]) -> DataFrame:
    return (
        union_by_name(violation_dfs)
        .groupBy("table_name", "rule", "row_key")
        .agg(count("*").alias("n_rows"))
    )


def _find_null_or_duplicate_keys(
    df: DataFrame, table: Table, rule: str, key_cols: Sequence[str]
) -> DataFrame:
    has_key = col(key_cols[0]).isNotNull()
    key_counts_df = aggregate(df, key_cols, count("*").alias("n_rows"))
    violations_df = key_counts_df.where(~has_key | (col("n_rows") > 1)).select(
        lit(table.name).alias("table_name"),
        lit(rule).alias("rule"),
        when(has_key, concat_ws("|", *key_cols)).alias("row_key"),
        "n_rows",
    )
    return compute_with_small_splits(violations_df, df)


def check_not_null(t: Tables) -> DataFrame:
    """Find nulls in required columns. `rule` is the column name."""
    return _count_violations(
        _find_violations(t[table], table, not_null_violations(table))
        for table in ALL_TABLES
    )


def check_primary_keys(t: Tables) -> DataFrame:
    """Find null or duplicate primary keys, including those of exact duplicate rows."""
    return union_by_name(
        _find_null_or_duplicate_keys(t[table], table, table.key, [table.key])
        for table in ALL_TABLES
    )


def check_unique(t: Tables, profile: Profile = FULL) -> DataFrame:
    """Find unique constraint violations, ignoring keys with nulls. Composite key values are joined with '|'."""
    return union_by_name(
        _find_null_or_duplicate_keys(
            t[table].dropna(subset=key.columns), table, key.name, key.columns
        )
        for table in ALL_TABLES
        if (key := profile.unique(table))
    )


def check_foreign_keys(t: Tables) -> DataFrame:
    """Find sales and snapshots that reference a nonexistent store, product or promotion. Nulls are allowed."""

    def find_orphans(table: Table) -> DataFrame:
        joined_df, fk_violations = foreign_key_violations(t[table], table, t)
        return _find_violations(joined_df, table, fk_violations)

    return _count_violations(find_orphans(table) for table in FACT_TABLES)


def check_row_rules(t: Tables, profile: Profile = FULL) -> DataFrame:
    """Find rows that violate a check constraint. Nulls are allowed."""
    tables_with_rules = [table for table in ALL_TABLES if profile.rules(table)]
    return _count_violations(
        _find_violations(t[table], table, rule_violations(table, profile))
        for table in tables_with_rules
    )


def check_types(t: Tables) -> DataFrame:
    """Find strings over their maximum length and incoming values that cannot be cast to their column's type.

    `rule` has the form `<column>:<reason>`, where the reason is 'too_long', 'malformed' or 'overflow'.
    """

    def build_length_checks(table: Table) -> Violations:
        return {
            f"{column}:too_long": condition
            for column, condition in length_violations(table).items()
        }

    def build_parse_checks(table: Table) -> Violations:
        return {
            f"{field.name}:{reason}": parse_error_reason(col(field.name), field.type)
            == reason
            for field in table.attributes
            if is_staged_as_text(field)
            for reason in ("malformed", "overflow")
        }

    master_violation_dfs = [
        _find_violations(t[table], table, build_length_checks(table))
        for table in MASTER_TABLES
    ]
    staging_violation_dfs = [
        _find_violations(
            t[staging], staging, build_length_checks(table) | build_parse_checks(table)
        )
        for table, staging in STAGING_TABLES.items()
    ]
    return _count_violations(master_violation_dfs + staging_violation_dfs)
