"""Tests for restoring mart tables from exported SQL scripts."""

import shutil
from itertools import cycle
from pathlib import Path

import pytest

from reeltally.sources.mart import Mart
from reeltally.sources.schemas import MART_TABLES
from reeltally.sources.sql_restore import MalformedScriptError, restore
from reeltally.sources.sql_script import write_script
from tests.comparison import assert_same_rows
from tests.sample_tables import EDGE_CASE_STRINGS, day, create_dataframe

VALUES = {
    "string": [*EDGE_CASE_STRINGS, "''", "a\r\nb;", "(1, 2)", "x" * 20_000],
    "double": [
        None,
        0.1,
        -2.5e-9,
        12596902.0,
        float("inf"),
        -float("inf"),
        1e22,
        1 / 3,
        -0.0,
    ],
    "bigint": [None, 0, -(2**63), 2**53 + 1],
    "int": [0, None],
    "date": [day(1), None],
}


def create_edge_case_dataframe(spark, table_name: str):
    table = MART_TABLES[table_name]
    values_by_column = {
        column.name: cycle(VALUES[column.dataType.simpleString()])
        for column in table.schema
    }
    rows = [
        {column: next(values) for column, values in values_by_column.items()}
        for _ in VALUES["string"]
    ]
    return create_dataframe(
        spark,
        table,
        [{**row, "game_id": f"{index:03d}"} for index, row in enumerate(rows)],
    )


@pytest.fixture(scope="module")
def full(spark, tmp_path_factory) -> str:
    tables = {name: create_edge_case_dataframe(spark, name) for name in MART_TABLES}
    return write_script(spark, tables, str(tmp_path_factory.mktemp("full")))


def test_values_round_trip_and_later_script_overwrites_tables(spark, full, tmp_path):
    game_row = {
        "game_id": "007",
        "date_from": day(1),
        "has_wide": 1,
        "has_cohort": 1,
        "has_fdr": 0,
    }
    updated_tables = {
        "games": create_dataframe(spark, MART_TABLES["games"], [game_row]),
        "fdr_overview": create_dataframe(spark, MART_TABLES["fdr_overview"], []),
    }
    mart = Mart(spark, str(tmp_path / "mart"))
    report_df = restore(
        mart,
        {
            "full": full,
            "later": write_script(spark, updated_tables, str(tmp_path / "later")),
        },
    )
    for name, df in mart.tables().items():
        assert_same_rows(
            df,
            updated_tables.get(name) or create_edge_case_dataframe(spark, name),
            tolerance=0,
        )
    [games_summary] = report_df.filter("table_name = 'games'").collect()
    assert tuple(games_summary) == ("games", "007", "later", 1, 1, 13, 2)


# Synthetic statements that are intentionally malformed.
@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO domains VALUES ('1');",
        "INSERT INTO domains VALUES ('1', 'a', 'b');",
        "INSERT INTO domains VALUES ('1', 'cut off",
        "INSERT INTO dau_daily VALUES ('2026-02-30', '1', 'a', 5);",
        "INSERT INTO players VALUES (1);",
        "DELETE FROM games;",
    ],
)
def test_restore_rejects_malformed_statement_without_publishing(
    spark, full, tmp_path, statement
):
    script_dir = shutil.copytree(full, tmp_path / "script")
    Path(script_dir, "part-99999.txt").write_text(statement)
    mart = Mart(spark, str(tmp_path / "mart"))
    with pytest.raises(MalformedScriptError, match="malformed statement"):
        restore(mart, {"full": str(script_dir)})
    assert not mart.folder.exists()


def test_restore_rejects_scripts_with_missing_tables(spark, tmp_path):
    script_dir = write_script(
        spark,
        {"games": create_edge_case_dataframe(spark, "games")},
        str(tmp_path / "script"),
    )
    with pytest.raises(MalformedScriptError, match="no script holds domains"):
        restore(Mart(spark, str(tmp_path / "mart")), {"games": script_dir})
