"""Row-level validation against table constraints.

Validation flags rows rather than dropping them. It adds a ``reason`` column, which is null for
valid rows and otherwise lists every violated constraint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartmill.functions.rules import build_violation_checks
from cartmill.operators.frames import materialize
from cartmill.operators.joins import join_parent
from cartmill.schema import Table

REASON_COLUMN = "reason"


def is_valid() -> Column:
    return F.col(REASON_COLUMN).isNull()


def validate_rows(
    df: DataFrame,
    table: Table,
    parents: Mapping[Table, DataFrame],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Validate required fields, lengths, ranges and foreign keys to the given parents.

    ``parents`` maps each parent table to the ids that the rows may reference. Any additional
    parent columns are included in the result. For ``keys_like``, see ``join_parent``.
    """
    violations = {}
    for field in table.fields:
        violations.update(build_violation_checks(field))

    joined = df
    keys = df if keys_like is None else keys_like
    fk_flags = {
        f"_known_{f.name}": f for f in table.foreign_keys if f.parent in parents
    }
    for flag, field in fk_flags.items():
        ids = parents[field.parent].withColumnRenamed(
            field.parent.id_column, field.name
        )
        ids = ids.withColumn(flag, F.lit(True))
        spread_by = next(column for column in table.key if column != field.name)
        joined = join_parent(
            joined, ids, field.name, "left", spread_by=spread_by, keys_like=keys
        )
        violations[f"{field.name} is unknown"] = (
            F.col(field.name).isNotNull() & F.col(flag).isNull()
        )

    reasons = F.concat_ws(
        "; ", *(F.when(condition, message) for message, condition in violations.items())
    )
    parent_columns = joined.drop(*df.columns, *fk_flags).columns
    return joined.select(
        *df.columns, *parent_columns, F.nullif(reasons, F.lit("")).alias(REASON_COLUMN)
    )


def exclude_existing_keys(
    entries: DataFrame, existing: DataFrame, unique_key: Sequence[str]
) -> DataFrame:
    """Return the entries whose ``unique_key`` values are not in ``existing``."""
    existing_keys = existing.select(*unique_key).distinct()
    return join_parent(
        entries, existing_keys, unique_key, "left_anti", spread_by="entry_id"
    )


def reject_duplicates(
    entries: DataFrame, unique_key: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Flag all but the first valid entry for each ``unique_key`` as duplicates.

    The first is also flagged if its key is in ``existing``. Key columns must be required fields.
    Only conflicting keys are joined back, which avoids reshuffling the entries when conflicts are
    few and keeps a very common placeholder value from sending all its entries to one task.
    """
    valid_df = entries.filter(is_valid())
    key_exists = F.isnotnull("_taken")
    key_stats = valid_df.groupBy(*unique_key).agg(
        F.min("entry_id").alias("_first"), F.count("*").alias("_n")
    )
    existing_keys = (
        existing.select(*unique_key).distinct().withColumn("_taken", F.lit(True))
    )
    key_stats = join_parent(
        key_stats,
        existing_keys,
        unique_key,
        "left",
        spread_by="_first",
        keys_like=entries,
    )
    conflicts = materialize(
        key_stats.filter(key_exists | (F.col("_n") > 1)).drop("_n"), "contested"
    )
    is_duplicate = key_exists | (F.col("entry_id") != F.col("_first"))
    duplicate_reason = F.when(is_duplicate, f"{' and '.join(unique_key)} already taken")
    return (
        join_parent(entries, conflicts, unique_key, "left", spread_by="entry_id")
        .withColumn(REASON_COLUMN, F.coalesce(REASON_COLUMN, duplicate_reason))
        .select(*entries.columns)
    )
