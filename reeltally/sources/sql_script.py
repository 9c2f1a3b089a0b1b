"""SQL scripts that recreate summary tables in the dashboard's database.

A script is a directory of text files to be run in filename order. Each file contains complete
statements, and a table's ``DROP`` and ``CREATE`` precede its inserts, so scripts are idempotent.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, explode, lit, posexplode

from reeltally.functions.sql_text import (
    insert_statement,
    extract_insert_tables,
    sql_type,
)
from reeltally.sources.reports import write_lines
from reeltally.sources.schemas import MART_TABLES, Table

# Keeps each file small enough to upload, or to validate in a single task.
STATEMENTS_PER_FILE = 100_000

# Partial scripts, and the tables that each one replaces.
PRESETS = {
    "churn": tuple(name for name in MART_TABLES if name.startswith("churn")),
    "fdr": ("fdr_overview", "fdr_segments"),
    "games_fdr": ("games", "fdr_overview", "fdr_segments"),
    "segment": ("segment_cross",),
}


def build_recreate_ddl(table: Table) -> str:
    """Return the ``DROP`` and ``CREATE`` statements for a table, including its primary key."""
    column_defs = [
        f"{column.name} {sql_type(column.dataType)}"
        + (
            f" DEFAULT {table.defaults[column.name]}"
            if column.name in table.defaults
            else ""
        )
        for column in table.schema
    ]
    body = ",\n    ".join([*column_defs, f"PRIMARY KEY ({', '.join(table.key)})"])
    return f"DROP TABLE IF EXISTS {table.name};\nCREATE TABLE {table.name} (\n    {body}\n);"


def write_script(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> str:
    """Publish a script for the tables in the given order and return its directory.

    The global sort range-partitions the statements, and Spark numbers the files by partition.
    """
    ddl_statements = lit([build_recreate_ddl(MART_TABLES[name]) for name in tables])
    statement_dfs = [
        spark.range(1)
        .select(posexplode(ddl_statements).alias("table_order", "statement"))
        .withColumn("is_row", lit(False))
    ]
    statement_dfs += [
        df.select(
            lit(table_order).alias("table_order"),
            insert_statement(name, MART_TABLES[name].schema).alias("statement"),
            lit(True).alias("is_row"),
        )
        for table_order, (name, df) in enumerate(tables.items())
    ]
    script_df = reduce(DataFrame.unionByName, statement_dfs).orderBy(
        "table_order", "is_row", "statement"
    )
    return write_lines(script_df.select("statement"), path, STATEMENTS_PER_FILE)


def count_inserts(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Read a script and count its ``INSERT`` statements for each named table.

    Files are read whole rather than by line, because a quoted value may contain line breaks.
    """
    inserts_df = (
        spark.read.text(folder, wholetext=True)
        .select(explode(extract_insert_tables("value")).alias("table_name"))
        .withColumn("inserts", lit(1))
    )
    table_order = array_position(lit(list(names)), col("table_name")).cast("int")
    names_df = spark.range(1).select(explode(lit(list(names))).alias("table_name"))
    return (
        inserts_df.unionByName(names_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(table_order.alias("table_order"), count("inserts").alias("insert_count"))
    )
