"""What all text operators share: how documents are identified, ordered and handed to Python.

A table of documents has an integer ``doc_id`` and a string ``text``, and any other columns. Either
may be null, and ids may repeat. An operator that adds a column replaces one of the same name.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reeltally.llm.arrays import lengths_to_offsets, run_offsets

# Text that array code sees at a time. Its working arrays take some tens of times as much.
SLICE_BYTES = 1 << 20

LAST_RANK = 2**63 - 1


def doc_rank() -> Column:
    """A document's place in the corpus: its id, and after all others if it has none."""
    return coalesce(col("doc_id").cast("long"), lit(LAST_RANK))


def doc_key() -> Column:
    """A key that is never null and tells apart rows that share an id but not their text."""
    return struct(doc_rank().alias("rank"), xxhash64("doc_id", "text").alias("tag"))


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """A text's bytes; none for null."""
    return coalesce(text, lit("")).cast("binary")


def unique_column_name(rows: DataFrame, name: str) -> str:
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add a struct's fields as columns."""
    holder = unique_column_name(rows, "fields")
    # Behind a generator, the struct is not computed anew for each filter on one of its fields.
    held = rows.withColumn(holder, explode(array(record)))
    names = held.schema[holder].dataType.names
    return held.withColumns({name: col(holder)[name] for name in names}).drop(holder)


def join_as_struct(
    docs: DataFrame, facts: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join rows keyed by ``doc_key`` as one struct column, whose name is returned too."""
    holder = unique_column_name(docs, "facts")
    packed = facts.select(struct(*facts.columns).alias(holder))
    return docs.join(packed, doc_key() == col(holder)["doc_key"], how), holder


def slice_by_size(sizes: Sequence[int], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into runs that exceed ``limit`` in total size by less than their last row."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def map_text_batches(
    describe: Callable[..., Sequence], fields: str, texts: Column, *others: Column
) -> Column:
    """A struct with the given fields, computed a slice of rows at a time.

    ``describe`` gets the binary, non-null ``texts`` as a list and the other columns as Arrow
    arrays. It returns one sequence of values for each field.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def describe_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch.field(0)).to_numpy()):
                first, *rest = batch[rows].flatten()
                columns = zip(
                    describe(first.to_pylist(), *rest), arrow_fields, strict=True
                )
                arrays = [
                    _to_arrow_array(values, field.type) for values, field in columns
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    inputs = [
        column.alias(f"input_{index}") for index, column in enumerate((texts, *others))
    ]
    return describe_texts(struct(*inputs))


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
