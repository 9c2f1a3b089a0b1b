"""CSV files for spreadsheets and JSON reports for the dashboard, both written by executors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.sources.versions import VersionedFolder

# Spreadsheet applications detect a CSV file as UTF-8 only if it starts with a BOM.
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Publish CSV files that each start with a BOM and a header, and return the stored rows."""
    spark = rows.sparkSession
    first_col = rows.columns[0]
    with VersionedFolder(spark, path).publish() as version_dir:
        rows.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col).write.csv(
            version_dir, **CSV_DIALECT
        )
    return read_csv(spark, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current CSV version, failing on malformed rows instead of returning nulls."""
    return spark.read.csv(
        VersionedFolder(spark, path).current(),
        schema=schema,
        multiLine=True,
        mode="FAILFAST",
        # Preserve quoted empty strings; unquoted empty fields are still read as null.
        nullValue="\0",
        **CSV_DIALECT,
    )


def write_json(reports: DataFrame, path: str) -> DataFrame:
    """Publish reports as JSON Lines, including null fields, and return the stored rows."""
    spark = reports.sparkSession
    with VersionedFolder(spark, path).publish() as version_dir:
        reports.write.json(version_dir, ignoreNullFields=False)
    return spark.read.json(version_dir, schema=reports.schema, mode="FAILFAST")


def write_lines(lines_df: DataFrame, path: str, lines_per_file: int = 0) -> str:
    """Publish a single text column as UTF-8 files and return their directory."""
    with VersionedFolder(lines_df.sparkSession, path).publish() as version_dir:
        lines_df.write.option("maxRecordsPerFile", lines_per_file).text(version_dir)
    return version_dir
