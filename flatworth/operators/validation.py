"""Validation rules for decoded messages."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnotnull, isnull, length, lit, when

from flatworth.functions.conditions import first_match
from flatworth.operators.codec import has_json_field
from flatworth.schemas import MAX_NAME_LENGTH, NAME_COLUMNS, EXPECTED_RANGES


class ValidationRule(NamedTuple):
    """A rule that rejects a message when ``broken`` is true, reporting the ``field`` and ``reason``."""

    field: str | None
    reason: str
    broken: Column


def readable() -> ValidationRule:
    """Build a rule requiring the payload to be a complete JSON object."""
    return ValidationRule(None, "unreadable", ~col("readable"))


def required(field: str) -> list[ValidationRule]:
    """Build rules requiring a non-null field. A value present in the payload but decoded as null is a type mismatch."""
    return [
        ValidationRule(field, "mistyped", isnull(field) & has_json_field(field)),
        ValidationRule(field, "missing", isnull(field)),
    ]


def fits_column(name: str) -> ValidationRule:
    """Build a rule limiting the field to the listings table's maximum name length."""
    return ValidationRule(name, "too_long", length(name) > MAX_NAME_LENGTH)


def build_range_rule(field: str) -> ValidationRule:
    """Build a rule requiring a numeric field to be within its expected range."""
    return ValidationRule(
        field, "out_of_range", ~col(field).between(*EXPECTED_RANGES[field])
    )


def build_storage_rules() -> list[ValidationRule]:
    """Build the ingestion rules: the payload must parse and names must fit the table. Nulls are allowed."""
    return [readable(), *map(fits_column, NAME_COLUMNS)]


def build_completeness_rules(fields: Iterable[str]) -> list[ValidationRule]:
    """Build rules requiring a parseable payload with all ``fields`` non-null."""
    return [readable(), *(rule for field in fields for rule in required(field))]


def build_strict_rules(fields: Iterable[str]) -> list[ValidationRule]:
    """Build rules checking that the payload parses, then each field's presence, type, and length or range."""
    rules = [readable()]
    for field in fields:
        rules += required(field)
        if field in NAME_COLUMNS:
            rules.append(fits_column(field))
        if field in EXPECTED_RANGES:
            rules.append(build_range_rule(field))
    return rules


def screen(decoded: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Validate messages, adding the ``field`` and ``reason`` of the first failed rule.

    Both are null for valid messages, whose ``payload`` is also set to null because it is no longer needed.
    """
    failed_rule_index = col("_rule_no")
    result_columns = {
        "field": get(lit([rule.field for rule in rules]), failed_rule_index).cast(
            "string"
        ),
        "reason": get(lit([rule.reason for rule in rules]), failed_rule_index),
        "payload": when(isnotnull(failed_rule_index), col("payload")),
    }
    validated = decoded.withColumn(
        "_rule_no",
        first_match((rule.broken, index) for index, rule in enumerate(rules)),
    )
    return validated.withColumns(result_columns).drop("_rule_no")


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return validated.where(isnull("reason"))


def rejected(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation."""
    return validated.where(isnotnull("reason"))
