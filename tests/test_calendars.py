"""Test bitmap-encoded dates and cohort memberships against plain Python sets."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import date_add

from reeltally.operators import calendars, cohorts, segments
from reeltally.sources.schemas import COHORT_BASE, MECHANISM_STATS
from tests.sample_tables import create_dataframe


def since_epoch(number: int | None) -> date | None:
    return None if number is None else date(1970, 1, 1) + timedelta(days=number)


@pytest.fixture(scope="module")
def histories() -> list[list[int]]:
    """Return each player's active dates as epoch days.

    Covers 64-bit word boundaries, dates before 1970, dates centuries apart and random dates.
    """
    rng = random.Random(5)
    edge_cases = [
        [0],
        [63],
        [-1],
        [-64],
        [63, 64],
        [-1, 0],
        [0, 63],
        [62, 127],
        [-90_000, 900_000],
    ]
    random_histories = [
        sorted(rng.sample(range(-100, 200), rng.randrange(1, 60))) for _ in range(40)
    ]
    return [*edge_cases, list(range(-64, 129)), *random_histories]


@pytest.fixture(scope="module")
def play(spark, histories):
    rows = [
        {"game_id": "g", "player_id": player_id, "date": since_epoch(day)}
        for player_id, days in enumerate(histories)
        for day in days + days[::3]
    ]
    return create_dataframe(spark, MECHANISM_STATS, rows)


def test_active_days_include_first_previous_and_next_dates(play, histories):
    expected = [
        ("g", player_id, *map(since_epoch, (day, days[0], prev_day, next_day)))
        for player_id, days in enumerate(histories)
        for prev_day, day, next_day in zip([None, *days], days, [*days[1:], None])
    ]
    assert sorted(map(tuple, calendars.get_active_days(play).collect())) == expected


def test_play_days_are_counted_across_bitmap_words(play, histories):
    totals = segments.player_totals(play).orderBy("player_id").collect()
    assert [row.play_days for row in totals] == [len(days) for days in histories]


@pytest.mark.parametrize("ahead", [1, 7, -64])
def test_activity_lookup_does_not_duplicate_rows(play, histories, ahead):
    rows = calendars.with_activity_on(
        play, date_add("date", ahead), play, "seen"
    ).collect()
    assert len(rows) == play.count()
    for row in rows:
        target_day = (row.date - since_epoch(0)).days + ahead
        assert row.seen == (target_day in histories[row.player_id])


def test_membership_deduplication_preserves_any_day_index(spark):
    day_indexes = [-(2**31), -65, -64, -1, 0, 1, 63, 64, 69, 2**31 - 1]
    memberships = sorted(
        ("g", 1, since_epoch(day), i) for day in (0, 1, 64) for i in day_indexes
    )
    duplicated_df = spark.createDataFrame(memberships * 2, COHORT_BASE.schema)
    assert (
        sorted(map(tuple, cohorts.deduplicate_memberships(duplicated_df).collect()))
        == memberships
    )
