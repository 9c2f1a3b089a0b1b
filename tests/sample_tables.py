"""Small test tables. All rows, including the malformed text, are synthetic."""

import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reeltally.sources import schemas
from reeltally.sources.schemas import Table

TABLES = (
    schemas.MECHANISM_STATS,
    schemas.PLAYER_DAILY,
    schemas.COHORT_BASE,
    schemas.RETENTION_FLAGS,
    schemas.TRACED_PLAYERS,
    schemas.GAME_SOURCES,
    schemas.DASHBOARD_REQUESTS,
)
NAN = float("nan")
EDGE_CASE_STRINGS = [
    None,
    "",
    "ALL",
    "NULL",
    "abc ",
    "D'ARC",
    'a,"b"',
    "back\\",
    "館",
    "🎰",
    "ｗｉｄｅ",
    "x');\nINSERT INTO games VALUES ('y",
]

# game_id -> (days in the wide source, days in the cohort source, registered source kinds)
GAMES = {
    "007": (range(0, 75), range(5, 80), ("wide", "cohort")),
    "100": (range(10, 50), (), ("wide",)),
    "200": ((), range(0, 45), ("cohort", "archive")),
    "300": (range(0, 20), range(30, 50), ("cohort",)),
    "400": (range(9, 10), range(9, 10), ("wide", "cohort")),
    "5'0": (range(0, 30), range(0, 30), ()),
    "600": ((), (), ("wide", "cohort")),
    "demo": (range(0, 30), range(0, 30), ("wide", "cohort")),
}


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is 2026-01-01."""
    return date(2025, 12, 31) + timedelta(days=day_number)


def create_arrow_table(table: Table, rows: list[dict]) -> pyarrow.Table:
    """Build an Arrow table with the given table's schema, filling missing columns with null."""
    return pyarrow.Table.from_pylist(rows, schema=to_arrow_schema(table.schema))


def create_dataframe(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for table in TABLES:
        arrow_table = create_arrow_table(table, rows_by_table.get(table.name, []))
        pyarrow.parquet.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate random rows for each table, including duplicates and edge-case values.

    Ratios are mostly multiples of 1/64, so their floating-point sums are exact in any order.
    """
    rng = random.Random(seed)
    rows_by_table = {table.name: [] for table in TABLES}

    def add_rows(table: str, **values) -> None:
        rows_by_table[table] += [values] * rng.choice([1] * 8 + [2, 4])

    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    def sample_spin_count() -> int | None:
        return sample_value(
            int(rng.lognormvariate(4.5, 1.5)), None, 0, -5, 100, 101, 500, 10**7, 10**8
        )

    def sample_ratio() -> float | None:
        return sample_value(
            rng.randrange(130) / 64,
            None,
            NAN,
            -1.0,
            0.0,
            0.5,
            1.0,
            1.25,
            9999.0,
            12000.0,
        )

    def sample_amount() -> float | None:
        return sample_value(
            rng.randrange(4000) / 4, None, NAN, -8.0, 0.0, 0.5, 1.0, 10.0, 1e9
        )

    def build_common_fields(game_id: str, player_id: int, day_number: int) -> dict:
        load_date = day(day_number + sample_value(1, 0, 2, 40))
        load_time = time(rng.choice([0, 23]), 30, tzinfo=UTC)
        return {
            "game_id": game_id,
            "player_id": player_id,
            "date": day(day_number),
            "domain": sample_value(rng.choice(["AA", "BB"]), *EDGE_CASE_STRINGS),
            "loaded_at": datetime.combine(load_date, load_time),
        }

    for game_id, (wide_days, cohort_days, source_kinds) in GAMES.items():
        rows_by_table["game_sources"] += [
            {"game_id": game_id, "source_kind": kind, "source_path": "unused"}
            for kind in source_kinds
        ]
        for player_id in [-(2**63), 2**63 - 1, *range(22)]:
            activity_rate = rng.choice([0.03, 0.08, 0.2, 0.6])
            churn_day = rng.randrange(15, 130)
            active_days = [
                n for n in range(min(churn_day, 80)) if rng.random() < activity_rate
            ]
            for n in (n for n in active_days if n in wide_days):
                spin_count = sample_spin_count()
                for _ in range(rng.choice([1, 1, 2])):
                    mode = (
                        "Demo"
                        if game_id == "demo"
                        else sample_value("Normal", None, "normal", "Normal ")
                    )
                    add_rows(
                        "mechanism_stats",
                        **build_common_fields(game_id, player_id, n),
                        mode=mode,
                        daily_spin_cnt=spin_count,
                        daily_total_bet=sample_amount(),
                        daily_avg_bet=sample_amount(),
                        daily_rtp=sample_ratio(),
                    )
                flags = {
                    f"d{k}": sample_value(1 if n + k in active_days else None, 0, 1)
                    for k in (1, 7)
                }
                add_rows(
                    "retention_flags",
                    game_id=game_id,
                    player_id=player_id,
                    date=day(n),
                    **flags,
                )
            for n in (
                n for n in active_days if n in cohort_days and rng.random() < 0.9
            ):
                login_count = sum(
                    n - 6 <= active_day <= n for active_day in active_days
                )
                for _ in range(sample_value(1, 1, 2)):
                    add_rows(
                        "player_daily",
                        **build_common_fields(game_id, player_id, n),
                        spin_count=sample_spin_count(),
                        avg_bet=sample_amount(),
                        rtp=sample_ratio(),
                        win_ratio=sample_value(sample_ratio(), 0.1, 0.5, 1.0),
                        entry_balance=sample_amount(),
                        exit_balance=sample_amount(),
                        free_game_count=sample_value(0, None, 3),
                        bonus_game_count=sample_value(0, None, 1),
                        login_count_d7=sample_value(login_count, None, 0, 1, 8),
                        stay=sample_value(int(n + 1 in active_days), None, 0, 1, 2),
                    )
                day_indexes = [
                    active_day - n
                    for active_day in active_days
                    if active_day >= n and rng.random() < 0.85
                ]
                for day_index in day_indexes + sample_value(
                    [], [], [-1], [-65], [31], [70]
                ):
                    membership = {
                        "game_id": game_id,
                        "player_id": player_id,
                        "cohort_day": day(n),
                    }
                    add_rows("cohort_base", **membership, day_index=day_index)
            if rng.random() < 0.2:
                add_rows("traced_players", game_id=game_id, player_id=player_id)

    endpoints = [
        "games",
        "domains",
        "dau",
        "rtp",
        "segment",
        "churn",
        "first_day",
        "cohort",
    ]
    date_bounds = [None, None, "", "2026-01-10", "2026-02", "2026-02-20", "soon"]
    max_day_values = [
        None,
        "",
        "0",
        "1",
        "007",
        "30",
        "69",
        "70",
        "7\n",
        " 7",
        "-3",
        "٧",
        "9" * 40,
    ]
    rows_by_table["dashboard_requests"] = [
        {
            "request_id": request_id,
            "endpoint": sample_value(
                rng.choice(endpoints), "", "DAU", "cohort", "cohort", "dau", "rtp"
            ),
            "game_id": sample_value(rng.choice(list(GAMES)), None, "", "7", "007 "),
            "domain": rng.choice([None, None, "AA", rng.choice(EDGE_CASE_STRINGS)]),
            "date_from": rng.choice(date_bounds),
            "date_to": rng.choice(date_bounds),
            "max_day": rng.choice(max_day_values),
        }
        for request_id in range(400)
    ]
    return rows_by_table
