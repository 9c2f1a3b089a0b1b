"""Expressions that collect small groups of summary rows into arrays for nested reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    sort_array,
    struct,
    when,
)


def collect_sorted_structs(
    fields: Sequence[Column | str],
    order_by: Sequence[Column | str],
    where: Column | None = None,
) -> Column:
    """Aggregate a group's rows into an array of structs, sorted ascending by ``order_by``.

    The whole group is collected into a single value, so use this only when the report bounds the
    array size, such as one element per bin.
    """
    keyed = struct(struct(*order_by).alias("key"), struct(*fields).alias("item"))
    filtered = keyed if where is None else when(where, keyed)
    return sort_array(collect_list(filtered))["item"]


def list_or_empty(column: str) -> Column:
    """Replace null arrays, such as those from unmatched outer join rows, with empty arrays."""
    return coalesce(column, array()).alias(column)
