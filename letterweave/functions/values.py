"""Column expressions for names, lists and counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from letterweave.conventions import ALIAS_SUFFIX, LIST_SEPARATOR


def canonical_name(
    name: Column, suffix: str = ALIAS_SUFFIX, aliases: Mapping[str, str] | None = None
) -> Column:
    """Resolve an archive name through ``aliases`` and remove the alias suffix."""
    if aliases:
        lookup = F.create_map(
            *(F.lit(text) for entry in aliases.items() for text in entry)
        )
        name = F.coalesce(F.try_element_at(lookup, name), name)
    return F.replace(name, F.lit(suffix))


def split_list(text: Column | str) -> Column:
    """Split a delimited string into an array, preserving whitespace and empty elements."""
    return F.split(text, LIST_SEPARATOR)


def non_empty(values: Column) -> Column:
    """Return the array, or null if it is empty."""
    return F.when(F.array_size(values) > 0, values)


def join_list(values: Column) -> Column:
    """Join an array into a delimited string, returning null if it is empty."""
    return F.array_join(non_empty(values), LIST_SEPARATOR)


def count_distinct_elements(values: Column | str) -> Column:
    """Count the distinct elements of an array."""
    return F.array_size(F.array_distinct(values)).cast("bigint")


def sorted_set(value: Column | str) -> Column:
    """Aggregate distinct non-null values into an array in ascending order."""
    return F.sort_array(F.collect_set(value))


def concat_distinct(value: Column | str) -> Column:
    """Aggregate distinct values into a sorted, delimited string, or null if there are none."""
    return join_list(sorted_set(value))


def min_value(value: Column | str) -> Column:
    """Pick one value per group, using the minimum so that the result is deterministic."""
    return F.min(value)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def count_unordered_pairs(count: Column) -> Column:
    """Count the unordered pairs of ``count`` items using exact integer arithmetic."""
    return F.when(count % 2 == 0, F.shiftright(count, 1) * (count - 1)).otherwise(
        count * F.shiftright(count, 1)
    )


def record(**fields: Column | str) -> Column:
    """Build a struct from named fields. String values are treated as column names."""
    columns = {
        name: F.col(v) if isinstance(v, str) else v for name, v in fields.items()
    }
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that evaluate to true."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.array_remove(F.split(names, ","), "")
