"""Restore the summary tables from published SQL scripts.

Each script file contains a bounded number of complete statements, so files are parsed in parallel.
The restored rows are then serialized back to SQL and must reproduce the original statements
exactly. This round trip both validates the rows and rejects malformed input.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    get,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
)

from reeltally.functions.sql_text import (
    insert_statement,
    parse_literal,
    extract_literals,
    sql_type,
    split_statements,
)
from reeltally.keys import GAME_KEY
from reeltally.sources.mart import Mart
from reeltally.sources.schemas import INTAKE, MART_TABLES
from reeltally.sources.scratch import Workspace, empty_dataframe
from reeltally.sources.sql_script import build_recreate_ddl

# Maps each DDL statement to its table. These are the only statements allowed besides INSERT.
TABLE_NAME_BY_DDL = {
    statement: name
    for name, table in MART_TABLES.items()
    for statement in build_recreate_ddl(table).split("\n", 1)
}


class MalformedScriptError(ValueError):
    """The scripts contain SQL that this library would not generate, or are missing a table."""


def restore(mart: Mart, scripts: Mapping[str, str]) -> DataFrame:
    """Restore the mart from named script directories, oldest first; later ones overwrite tables.

    Any error leaves the mart unchanged. Returns control totals of the stored rows per table and
    game, along with their source script. Scripts contain no source metadata, so the next refresh
    of stale games rebuilds every game.
    """
    with Workspace(mart.spark) as workspace:
        statements = workspace.store(_read_statements(mart.spark, scripts))
        script_by_table = _latest_script_by_table(statements, list(scripts))
        script_map = create_map(
            *(lit(text) for pair in script_by_table.items() for text in pair)
        )
        latest_df = statements.filter(col("script") == script_map[col("table_name")])
        _validate_round_trip(
            {name: _parse_inserts(statements, name) for name in MART_TABLES}, statements
        )

        tables = {name: _parse_inserts(latest_df, name) for name in MART_TABLES}
        tables[INTAKE.name] = empty_dataframe(mart.spark, INTAKE.schema)
        mart.publish(
            [lambda: tables], verify=partial(_validate_round_trip, statements=latest_df)
        )
    totals = (
        _control_totals(df, name, script_by_table[name])
        for name, df in mart.tables().items()
    )
    return reduce(DataFrame.union, totals)


def _read_statements(spark: SparkSession, scripts: Mapping[str, str]) -> DataFrame:
    """Return one row per statement with its ``script`` and, for inserts, its ``table_name``."""
    statement_dfs = (
        spark.read.text(script_dir, wholetext=True).select(
            lit(name).alias("script"),
            explode(split_statements("value")).alias("statement"),
        )
        for name, script_dir in scripts.items()
    )
    target_table = nullif(
        regexp_extract("statement", r"^INSERT INTO (\w+) ", 1), lit("")
    )
    return reduce(DataFrame.union, statement_dfs).withColumn("table_name", target_table)


def _latest_script_by_table(
    statements: DataFrame, scripts: list[str]
) -> dict[str, str]:
    """Map each table to its latest script. Every script must drop and create its tables."""
    is_ddl = col("statement").isin(list(TABLE_NAME_BY_DDL))
    is_known = is_ddl | col("table_name").isin(list(MART_TABLES)).eqNullSafe(True)
    _raise_if_any_malformed(statements.filter(~is_known))

    entries_df = statements.select(
        "script", coalesce("table_name", "statement")
    ).distinct()
    entries = set(map(tuple, entries_df.collect()))
    script_by_table = {}
    for script in scripts:
        table_names = {
            TABLE_NAME_BY_DDL.get(text, text)
            for source, text in entries
            if source == script
        }
        for statement, name in TABLE_NAME_BY_DDL.items():
            if name in table_names and (script, statement) not in entries:
                raise MalformedScriptError(f"{script} does not drop and create {name}")
        script_by_table |= dict.fromkeys(table_names, script)
    if missing := [name for name in MART_TABLES if name not in script_by_table]:
        raise MalformedScriptError(f"no script holds {', '.join(missing)}")
    return script_by_table


def _parse_inserts(statements: DataFrame, name: str) -> DataFrame:
    inserts_df = statements.filter(col("table_name") == name)
    return inserts_df.select(extract_literals("statement").alias("literals")).select(
        *(
            parse_literal(get("literals", index), column.dataType).alias(column.name)
            for index, column in enumerate(MART_TABLES[name].schema)
        )
    )


def _validate_round_trip(
    tables: Mapping[str, DataFrame], statements: DataFrame
) -> None:
    """Raise if any ``INSERT`` is not reproduced by serializing the tables back to SQL."""
    rendered_dfs = (
        tables[name].select(insert_statement(name, table.schema))
        for name, table in MART_TABLES.items()
    )
    inserts_df = statements.filter(col("table_name").isNotNull()).select("statement")
    _raise_if_any_malformed(inserts_df.exceptAll(reduce(DataFrame.union, rendered_dfs)))


def _raise_if_any_malformed(statements: DataFrame) -> None:
    if malformed_row := statements.first():
        raise MalformedScriptError(
            f"malformed statement: {malformed_row.statement[:200]}"
        )


def _control_totals(df: DataFrame, name: str, script: str) -> DataFrame:
    def sum_metric(sql_types: tuple[str, ...], metric) -> Column:
        cols = (
            col(column.name)
            for column in df.schema
            if sql_type(column.dataType) in sql_types
        )
        zero = lit(0).cast("long")
        return F.sum(
            sum((coalesce(metric(value).cast("long"), zero) for value in cols), zero)
        )

    return df.groupBy(
        lit(name).alias("table_name"), GAME_KEY, lit(script).alias("script")
    ).agg(
        count("*").alias("row_count"),
        sum_metric(("TEXT", "INTEGER", "REAL"), isnull).alias("null_values"),
        sum_metric(("TEXT",), lambda value: length(value.cast("string"))).alias(
            "text_length"
        ),
        sum_metric(("INTEGER",), lambda value: value).alias("integer_sum"),
    )
