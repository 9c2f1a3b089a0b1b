"""Render rows as standard SQL text for the dashboard's database."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnan,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

# This literal overflows a double, so the database parses it as infinity.
INFINITY = "9e999"


def sql_type(data_type: DataType) -> str:
    """Map a Spark type to a database storage class. Dates are stored as text."""
    if isinstance(data_type, IntegralType):
        return "INTEGER"
    return "REAL" if isinstance(data_type, FractionalType) else "TEXT"


def sql_literal(value: Column, data_type: DataType) -> Column:
    """Render a value as ``NULL``, a number or a quoted string, escaping only single quotes."""
    text = value.cast("string")
    storage_class = sql_type(data_type)
    if storage_class == "REAL":
        text = when(~isnan(value), replace(text, lit("Infinity"), lit(INFINITY)))
    elif storage_class == "TEXT":
        text = concat(lit("'"), replace(text, lit("'"), lit("''")), lit("'"))
    return coalesce(text, lit("NULL"))


def insert_statement(table: str, schema: StructType) -> Column:
    """Build one ``INSERT`` statement per row from the columns in ``schema``."""
    values = [sql_literal(col(field.name), field.dataType) for field in schema]
    return concat(
        lit(f"INSERT INTO {table} VALUES ("), concat_ws(", ", *values), lit(");")
    )


def extract_insert_tables(script: Column | str) -> Column:
    """Extract the target table of every ``INSERT`` in a script, ignoring string literals."""
    without_strings = regexp_replace(script, "'[^']*'", "")
    return regexp_extract_all(without_strings, lit(r"INSERT INTO (\w+) VALUES"), 1)


def split_statements(script: Column | str) -> Column:
    """Split a script into statements, discarding only the whitespace between them."""
    return regexp_extract_all(script, lit(r"(?=\S)(?:[^';]++|'[^']*+'?)*+;?"), 0)


def extract_literals(statement: Column | str) -> Column:
    """Extract the raw literals from an ``INSERT`` generated by :func:`insert_statement`."""
    return regexp_extract_all(statement, lit(r"[(,] ?((?:'[^']*+')++|[^,)]*+)"), 1)


def parse_literal(literal: Column, data_type: DataType) -> Column:
    """Parse the output of :func:`sql_literal`, returning null if it is invalid for the type."""
    if sql_type(data_type) == "TEXT":
        unquoted = substring(literal, 2, length(literal) - 2)
        literal = when(literal.startswith("'"), replace(unquoted, lit("''"), lit("'")))
    return literal.try_cast(data_type)
