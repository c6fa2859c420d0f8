"""Row-level validation against a table's declared constraints.

Parquet enforces no constraints, so loads, inserts, streams and checks all apply these expressions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from tillbook.functions.parsing import parse, parse_error_reason
from tillbook.model import FULL, Profile, Table, Tables, is_staged_as_text
from tillbook.operators.joins import flag_orphans

Violations = dict[str, Column]


def not_null_violations(table: Table) -> Violations:
    """Map each required column, excluding the primary key, to a predicate that is true when it is null."""
    return {
        field.name: expr(f"{field.name} IS NULL")
        for field in table.attributes
        if field.required
    }


def length_violations(table: Table) -> Violations:
    """Map each string column to a predicate that is true when it exceeds its maximum length."""
    return {
        f.name: expr(f"length({f.name}) > {f.max_length}")
        for f in table.fields
        if f.max_length
    }


def rule_violations(table: Table, profile: Profile) -> Violations:
    """Map each rule to a predicate that is true when the row violates it."""
    return {rule.name: expr(f"NOT ({rule.condition})") for rule in profile.rules(table)}


def foreign_key_violations(
    df: DataFrame, table: Table, parent_tables: Tables
) -> tuple[DataFrame, Violations]:
    """Return `df` joined to its parent tables and a violation predicate per foreign key. Nulls are allowed."""
    for fk in table.links:
        df = flag_orphans(df, parent_tables[fk.parent], fk.name, f"_unknown_{fk.name}")
    return df, {fk.name: col(f"_unknown_{fk.name}") for fk in table.links}


def any_violation(violations: Violations) -> Column:
    return reduce(or_, violations.values(), lit(False))


def validate_rows(
    df: DataFrame, table: Table, parent_tables: Tables, profile: Profile = FULL
) -> DataFrame:
    """Add a `reason` column with the first failed check ('null', 'length', 'range', 'parent'), or null if valid."""
    joined_df, fk_violations = foreign_key_violations(df, table, parent_tables)
    reason = (
        when(
            col(table.key).isNull() | any_violation(not_null_violations(table)), "null"
        )
        .when(any_violation(length_violations(table)), "length")
        .when(any_violation(rule_violations(table, profile)), "range")
        .when(any_violation(fk_violations), "parent")
    )
    return joined_df.select(*table.columns, reason.alias("reason"))


def validate_incoming_lines(
    lines_df: DataFrame, table: Table, parent_tables: Tables, profile: Profile = FULL
) -> DataFrame:
    """Parse and validate incoming lines for `table`.

    Returns `line_id`, `batch_id`, the parsed attributes, a `sent` struct with their raw values, and
    `reason`. The reason is null for a valid line, otherwise the first failed check in this order: 'null',
    'length', 'malformed' or 'overflow', 'range', 'parent'.
    """
    attribute_cols = [field.name for field in table.attributes]
    fields_to_parse = [field for field in table.attributes if is_staged_as_text(field)]
    schema_error = coalesce(
        when(any_violation(not_null_violations(table)), "null").when(
            any_violation(length_violations(table)), "length"
        ),
        *(parse_error_reason(col(field.name), field.type) for field in fields_to_parse),
    )
    parsed_df = lines_df.withColumns(
        {"sent": struct(*attribute_cols), "reason": schema_error}
    ).withColumns(
        {field.name: parse(col(field.name), field.type) for field in fields_to_parse}
    )
    joined_df, fk_violations = foreign_key_violations(parsed_df, table, parent_tables)
    constraint_error = when(
        any_violation(rule_violations(table, profile)), "range"
    ).when(any_violation(fk_violations), "parent")
    return joined_df.select(
        "line_id",
        "batch_id",
        *attribute_cols,
        "sent",
        coalesce("reason", constraint_error).alias("reason"),
    )
