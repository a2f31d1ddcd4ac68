"""Column helpers for parsing, filtering and safe division."""

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PRICE_PATTERN = r"\A[0-9]{1,10}(\.[0-9]{1,2})?\z"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing expressions through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*column_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))


def isin_null_safe(column: Column | str, values: Collection) -> Column:
    """Like ``isin``, but ``None`` matches nulls and the result is never null. Supports Parquet predicate pushdown."""
    column = as_column(column)
    in_values = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | in_values
        if None in values
        else column.isNotNull() & in_values
    )


def parse_id(text: Column | str) -> Column:
    """Parse a 64-bit integer with an optional sign and surrounding spaces. Invalid input becomes null."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_price(text: Column | str) -> Column:
    """Parse an unsigned price with up to ten integer digits and two decimal places. Invalid input becomes null."""
    text = as_column(text)
    return F.when(text.rlike(_PRICE_PATTERN), text.try_cast("decimal(12,2)"))


def matches_selection(
    text: Column | str, selected: Collection[str] | None, exact: bool = False
) -> Column:
    """Build a multi-select filter. ``None`` matches everything; unless ``exact``, substrings match (``'1'`` selects ``'21'``)."""
    if selected is None:
        return F.lit(True)
    text = as_column(text)
    return (
        text.isin(list(selected))
        if exact
        else any_of(text.contains(choice) for choice in selected)
    )


def safe_ratio(
    numerator: Column | str, denominator: Column | str, scale: int = 1
) -> Column:
    """Return ``numerator * scale / denominator``, or 0 if the denominator is 0. The result is not capped."""
    denominator = as_column(denominator)
    return F.when(denominator == 0, 0.0).otherwise(
        as_column(numerator) * scale / denominator
    )
