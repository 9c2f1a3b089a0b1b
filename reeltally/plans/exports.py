"""Publish summary tables as SQL for the dashboard's database."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltally.functions.sql_text import insert_statement
from reeltally.keys import DOMAIN_DAY_KEYS
from reeltally.plans.refresh import (
    refresh,
    read_registered_sources,
    store_table,
    store_tables,
)
from reeltally.sources.inputs import Location
from reeltally.sources.mart import Mart
from reeltally.sources.parallel import run_concurrently
from reeltally.sources.reports import write_lines
from reeltally.sources.schemas import MART_TABLES
from reeltally.sources.scratch import resolve_output_path
from reeltally.sources.sql_script import (
    PRESETS,
    STATEMENTS_PER_FILE,
    count_inserts,
    write_script,
)


def export_script(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> DataFrame:
    """Overwrite the script at ``path`` and count the ``INSERT`` statements written per table."""
    return count_inserts(spark, write_script(spark, tables, path), list(tables))


def sql_dump_full(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Refresh the mart and publish one script that recreates all eleven tables."""
    mart = Mart(spark, resolve_output_path(spark, output_dir, "mart"))
    refresh(mart, read_registered_sources(spark, data_dir))
    return export_script(
        spark, mart.tables(), resolve_output_path(spark, output_dir, "dump_full")
    )


def sql_dump_presets(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Publish the partial scripts for churn, retention, the catalog and the segments."""
    table_names = [
        name
        for name in MART_TABLES
        if any(name in preset_tables for preset_tables in PRESETS.values())
    ]
    sources = read_registered_sources(spark, data_dir)
    stored_tables = dict(
        zip(table_names, store_tables(spark, sources, output_dir, *table_names))
    )

    def export_preset(preset: str) -> DataFrame:
        tables = {name: stored_tables[name] for name in PRESETS[preset]}
        counts_df = export_script(
            spark, tables, resolve_output_path(spark, output_dir, f"dump_{preset}")
        )
        return counts_df.select(lit(preset).alias("preset"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(export_preset, name) for name in PRESETS]),
    )


def sql_insert_statements(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write daily active players as bare ``INSERT`` statements, and return them with their keys."""
    table = MART_TABLES["dau_daily"]
    statements_df = store_table(spark, data_dir, output_dir, table.name).select(
        *DOMAIN_DAY_KEYS, insert_statement(table.name, table.schema).alias("statement")
    )
    path = resolve_output_path(spark, output_dir, "dau_daily_inserts")
    write_lines(statements_df.select("statement"), path, STATEMENTS_PER_FILE)
    return statements_df
