"""Column expressions for the field-level validation rules in :mod:`cartmill.schema`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartmill.functions.money import stored_price
from cartmill.schema import RAW_PRICE, Field


def exceeds_max_length(field: Field) -> Column:
    """Check whether a string exceeds the field's maximum length in Unicode code points."""
    return F.length(field.name) > field.max_length


def is_out_of_range(field: Field) -> Column:
    out_of_range = F.lit(False)
    if field.minimum is not None:
        out_of_range |= F.col(field.name) < field.minimum
    if field.maximum is not None:
        out_of_range |= F.col(field.name) > field.maximum
    return out_of_range


def is_price_overflow(price: Column) -> Column:
    """Check whether a non-null price is NaN, infinite or too large for the stored decimal type."""
    return price.isNotNull() & stored_price(price).isNull()


def build_violation_checks(field: Field) -> dict[str, Column]:
    """Return the violation condition for each of the field's rules, keyed by failure reason."""
    checks = {}
    if field.required:
        checks[f"{field.name} is missing"] = F.col(field.name).isNull()
    if field.max_length is not None:
        checks[f"{field.name} is longer than {field.max_length}"] = exceeds_max_length(
            field
        )
    if field.has_range:
        checks[f"{field.name} is out of range"] = is_out_of_range(field)
    if field.type == RAW_PRICE:
        checks[f"{field.name} does not fit"] = is_price_overflow(F.col(field.name))
    return checks


def to_stored_value(field: Field) -> Column:
    """Convert a feed field for storage: fill nulls with its default and round prices to cents."""
    value = F.col(field.name)
    if field.type == RAW_PRICE:
        return stored_price(value)
    if field.defaults_to_arrival:
        return F.coalesce(value, "received_at")
    if field.default is not None:
        return F.coalesce(value, F.lit(field.default))
    return value
