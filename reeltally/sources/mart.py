"""The data mart: persisted summary tables that the dashboard reads.

All tables in a refresh are published as one version, so readers never see a mix of two runs.
A partial refresh is stored as a patch, which supersedes the refreshed games' rows in every table
without rewriting other games' files. Accumulated patches are compacted into a full version.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, to_json

from reeltally.keys import GAME_KEY
from reeltally.sources.parallel import TableBuilder, build_and_store
from reeltally.sources.schemas import INTAKE, MART_TABLES, STRING, columns
from reeltally.sources.versions import Version, VersionedFolder

STORED_TABLES = {**MART_TABLES, INTAKE.name: INTAKE}
REPLACED_GAMES = "replaced_games"
MAX_PATCHES = 16


class DuplicateKeyError(ValueError):
    """A table contains a duplicate primary key, which the dashboard's database would reject."""


class Mart:
    """The summary tables under ``path``. A read opens at most ``max_patches`` patches."""

    def __init__(
        self, spark: SparkSession, path: str, max_patches: int = MAX_PATCHES
    ) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.max_patches = max_patches

    def publish(
        self,
        builders: Iterable[TableBuilder],
        games: DataFrame | None = None,
        verify: Callable[[Mapping[str, DataFrame]], None] | None = None,
    ) -> None:
        """Build, write and validate tables, then publish them atomically.

        Each builder returns the tables that share a computation; builders run concurrently. With
        ``games``, only those games' rows are replaced, otherwise the whole mart is. ``verify``
        receives the written tables and can raise to abort publication.
        """
        if games is not None and len(self._versions()) > self.max_patches:
            self.publish([partial(self.tables, name) for name in STORED_TABLES])
        with self.folder.publish(patch=games is not None) as version_dir:
            written_tables = build_and_store(
                self.spark, builders, partial(self._write, version_dir)
            )
            if verify:
                verify(written_tables)
            _validate_unique_keys(written_tables)
            if games is not None:
                games.select(GAME_KEY).write.parquet(f"{version_dir}/{REPLACED_GAMES}")

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return a consistent snapshot of the named tables, or of all eleven by default."""
        versions = self._versions()
        return {name: self._current(name, *versions) for name in names or MART_TABLES}

    def table(self, name: str) -> DataFrame:
        return self.tables(name)[name]

    def row_counts(self) -> DataFrame:
        """Return the row count of each table, including 0 for empty tables."""
        names_df = self.spark.range(1).select(
            explode(lit(list(MART_TABLES))).alias("table_name")
        )
        return (
            self._row_owners()
            .unionByName(names_df, allowMissingColumns=True)
            .groupBy("table_name")
            .agg(count(GAME_KEY).alias("row_count"))
        )

    def row_counts_by_game(self) -> DataFrame:
        return (
            self._row_owners()
            .groupBy(GAME_KEY, "table_name")
            .agg(count("*").alias("row_count"))
        )

    def _row_owners(self) -> DataFrame:
        tagged_dfs = [
            df.select(GAME_KEY, lit(name).alias("table_name"))
            for name, df in self.tables().items()
        ]
        return reduce(DataFrame.unionByName, tagged_dfs)

    def _versions(self) -> list[Version]:
        versions = self.folder.live()
        if not versions:
            raise FileNotFoundError(
                f"no full refresh has been published in {self.folder.path}"
            )
        return versions

    def _current(self, name: str, base: Version, *patches: Version) -> DataFrame:
        """Return each game's rows from the latest version that rebuilt it."""
        if not patches:
            return self._scan(name, base.path)
        reader = self.spark.read.schema(columns(game_id=STRING))
        games_by_patch = {
            patch: reader.parquet(f"{patch.path}/{REPLACED_GAMES}") for patch in patches
        }
        rebuilt_df = (
            _union_with_index(games_by_patch)
            .groupBy(GAME_KEY)
            .agg(F.max("version").alias("rebuilt_in"))
        )
        stored_df = _union_with_index(
            {v: self._scan(name, v.path) for v in (base, *patches)}
        )
        is_current = col("version") == coalesce("rebuilt_in", lit(base.number))
        return STORED_TABLES[name].conform(
            stored_df.join(rebuilt_df, GAME_KEY, "left").filter(is_current)
        )

    def _scan(self, name: str, version_dir: str) -> DataFrame:
        return self.spark.read.schema(STORED_TABLES[name].schema).parquet(
            f"{version_dir}/{name}"
        )

    def _write(self, version_dir: str, name: str, df: DataFrame) -> DataFrame:
        """Write a table sorted by game for data skipping; it is too small to partition by game."""
        sorted_df = STORED_TABLES[name].conform(df).sortWithinPartitions(GAME_KEY)
        sorted_df.write.parquet(f"{version_dir}/{name}")
        return self._scan(name, version_dir)


def _validate_unique_keys(tables: Mapping[str, DataFrame]) -> None:
    key_dfs = [
        df.select(
            lit(name).alias("table_name"),
            to_json(struct(*STORED_TABLES[name].key)).alias("key"),
        )
        for name, df in tables.items()
    ]
    key_counts_df = (
        reduce(DataFrame.unionByName, key_dfs).groupBy("table_name", "key").count()
    )
    duplicate = key_counts_df.filter(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{duplicate.table_name} holds {duplicate.key} more than once"
        )


def _union_with_index(dfs: Mapping[Version, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.withColumn("version", lit(version.number)) for version, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
