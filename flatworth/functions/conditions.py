"""Multi-column predicates and conditional expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from flatworth.schemas import quoted


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name. Plain ``F.col`` would parse a dot as struct field access."""
    return col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def filled(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(quoted_col(name).isNotNull() for name in columns)


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition, or null if none matches."""
    first_case, *remaining_cases = cases
    return reduce(lambda acc, case: acc.when(*case), remaining_cases, when(*first_case))
