"""Load per-game upstream extracts into the common tables.

Extracts are partitioned by source kind and game, with one Parquet directory per table::

    <root>/wide/game=<id>/table=mechanism_stats/
    <root>/cohort/game=<id>/table=player_daily/
    <root>/cohort/game=<id>/table=cohort_base/

Cohort extracts have no game ID column, so it is derived from the path. A wide extract may contain
rows for other games, which are filtered out.

:class:`UpstreamExports` instead reads Parquet exports that use upstream table and column names.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    replace,
    substring_index,
)
from pyspark.sql.types import StructField, StructType

from reeltally.keys import GAME_KEY
from reeltally.operators.lookups import materialize_lookup, of_games
from reeltally.sources import filesystem
from reeltally.sources.inputs import COHORT, SOURCE_TABLES, WIDE, Sources, nan_to_null
from reeltally.sources.schemas import (
    COHORT_BASE,
    MECHANISM_STATS,
    PLAYER_DAILY,
    STRING,
    Table,
)
from reeltally.sources.scratch import empty_dataframe

TABLES_BY_KIND = {WIDE: (MECHANISM_STATS,), COHORT: (PLAYER_DAILY, COHORT_BASE)}

# Mappings between upstream and internal names, for tables and for the columns that differ.
UPSTREAM_TABLES = {
    "mechanism_stats": "MechanismStats",
    "player_daily": "VariableX",
    "cohort_base": "CohortBase",
}
UPSTREAM_COLUMN_MAPPING = {
    "GameID": "game_id",
    "PlayerID": "player_id",
    "Date": "date",
    "Domain": "domain",
    "Mode": "mode",
    "SpinCount": "spin_count",
    "AvgBet": "avg_bet",
    "RTP": "rtp",
    "WinRatio": "win_ratio",
    "FirstBeforeBalance": "entry_balance",
    "LastAfterBalance": "exit_balance",
    "FreeGameCount": "free_game_count",
    "BonusGameCount": "bonus_game_count",
    "LoginCount_D7": "login_count_d7",
    "Stay": "stay",
    "CohortDay": "cohort_day",
    "DayIndex": "day_index",
    "D1": "d1",
    "D7": "d7",
}


class UpstreamExports(Sources):
    """Read the registered ``<source_path>/<upstream name>.parquet`` tables, with NaN as null.

    Each table is read in one scan regardless of the number of games, deriving the game ID from the
    file path. All exports of a table must have the same column types. Timestamps in date columns
    are cast to dates, and a missing ``loaded_at`` column defaults to the file modification time.
    """

    def __init__(self, registry: DataFrame) -> None:
        super().__init__(lambda name: nan_to_null(self._read(SOURCE_TABLES[name])))
        self.registry = registry

    def of_games(self, game_filter: Callable[[DataFrame], DataFrame]) -> Sources:
        """Filter the registry so that other games' exports are never opened."""
        return UpstreamExports(game_filter(self.registry))

    def _read(self, table: Table) -> DataFrame:
        spark = self.registry.sparkSession
        suffix = f"/{UPSTREAM_TABLES[table.name]}.parquet"
        kind = WIDE if table in TABLES_BY_KIND[WIDE] else COHORT
        registered = self.registry.filter(col("source_kind") == kind).select(
            GAME_KEY, "source_path"
        )
        paths = {
            game_id: path.rstrip("/") + suffix for game_id, path in registered.collect()
        }
        if not paths:
            return empty_dataframe(spark, table.schema)

        def get_export_dir(uri_col: str) -> Column:
            directory = substring_index(uri_col, suffix, 1)
            return replace(directory, lit(":///"), lit(":/")).alias("export")

        uris = [
            (game_id, filesystem.to_uri(spark, path)) for game_id, path in paths.items()
        ]
        game_lookup = spark.createDataFrame(uris, "owner string, uri string")
        df = (
            spark.read.parquet(*sorted(set(paths.values())))
            .select(
                "*",
                get_export_dir("_metadata.file_path"),
                "_metadata.file_modification_time",
            )
            .withColumnsRenamed(UPSTREAM_COLUMN_MAPPING)
            .join(
                materialize_lookup(game_lookup.select("owner", get_export_dir("uri"))),
                "export",
            )
        )
        if GAME_KEY in df.columns:
            df = df.filter(col(GAME_KEY).cast("string") == col("owner"))
        if "loaded_at" not in df.columns:
            df = df.withColumnRenamed("file_modification_time", "loaded_at")
        return table.conform(df.withColumn(GAME_KEY, col("owner")))


def registered_games(registry: DataFrame, kind: str) -> DataFrame:
    return registry.filter(col("source_kind") == kind).select(GAME_KEY)


def filter_registered_games(sources: Sources, registry: DataFrame) -> Sources:
    """Filter each table to the games registered for its source kind."""
    filter_wide = of_games(registered_games(registry, WIDE))
    filter_cohort = of_games(registered_games(registry, COHORT))
    return Sources.of(
        filter_wide(sources.mechanism_stats),
        filter_cohort(sources.player_daily),
        filter_cohort(sources.cohort_base),
    )


def load_extracts(spark: SparkSession, root: str, registry: DataFrame) -> Sources:
    """Load the raw extracts of all registered games, with one scan per table.

    The game is a partition column, so partition pruning skips the files of unregistered extracts.
    """
    all_sources = _build_sources(
        lambda kind, table: _scan(
            spark, f"{root}/{kind}", table, names_game=kind == WIDE
        )
    )
    return filter_registered_games(all_sources, registry)


def build_inventory(sources: Sources, registry: DataFrame) -> DataFrame:
    """Return the row count, player count and date range per game and table.

    Registered tables with no loaded rows have zero counts.
    """
    table_dfs = []
    for kind, tables in TABLES_BY_KIND.items():
        for table in tables:
            date_col = col("date" if "date" in table.schema.names else "cohort_day")
            loaded = sources.table(table.name).select(
                GAME_KEY, "player_id", date_col.alias("day")
            )
            padded = loaded.unionByName(
                registered_games(registry, kind), allowMissingColumns=True
            )
            table_dfs.append(padded.withColumn("table_name", lit(table.name)))
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy(GAME_KEY, "table_name")
        .agg(
            count("day").alias("row_count"),
            count_distinct("player_id").alias("players"),
            F.min("day").alias("date_from"),
            F.max("day").alias("date_to"),
        )
    )


def _build_sources(reader: Callable[[str, Table], DataFrame]) -> Sources:
    pairs = (
        (kind, table) for kind, tables in TABLES_BY_KIND.items() for table in tables
    )
    return Sources.of(**{table.name: reader(kind, table) for kind, table in pairs})


def _scan(
    spark: SparkSession, base_path: str, table: Table, names_game: bool
) -> DataFrame:
    pattern = f"{base_path}/game=*/table={table.name}"
    if not filesystem.glob_exists(spark, pattern):
        return empty_dataframe(spark, table.schema)
    data_fields = [
        field for field in table.schema if names_game or field.name != GAME_KEY
    ]
    # Declare the partition column as a string to preserve leading zeros in game IDs.
    schema = StructType(
        [*data_fields, StructField("game", STRING), StructField("table", STRING)]
    )
    df = spark.read.schema(schema).option("basePath", base_path).parquet(pattern)
    game_id = coalesce("game", lit(""))
    if names_game:
        df = df.filter(col(GAME_KEY) == game_id)
    return table.conform(df.withColumn(GAME_KEY, game_id))
