"""Labelled bins for player segmentation, and categories for daily outcomes."""

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, lit, when

from reeltally.functions.numbers import as_column


@dataclass(frozen=True)
class Bins:
    """Labelled right-closed intervals: ``(lower, upper]``.

    Analyses group by the bin index, a small integer that also sorts correctly, and attach the
    label after aggregating.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("bins need exactly one more edge than labels")
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError("bin edges must rise")

    def order(self, value: Column | str) -> Column:
        """Return the zero-based bin index, or null if the value is null or out of range."""
        value = as_column(value)
        bin_index = when(value <= self.edges[0], None)
        for index, upper in enumerate(self.edges[1:]):
            bin_index = bin_index.when(value <= upper, index)
        return bin_index

    def label(self, bin_index: Column | str) -> Column:
        return get(lit(list(self.labels)), as_column(bin_index))

    def order_of_label(self, label: Column | str) -> Column:
        return (array_position(lit(list(self.labels)), as_column(label)) - 1).cast(
            "int"
        )

    def up_to(self, upper_bound: float) -> "Bins":
        """Return a copy with the last bin's upper bound replaced."""
        return replace(self, edges=(*self.edges[:-1], upper_bound))


class ExitType(NamedTuple):
    """Category for days whose win ratio (exit balance / entry balance) is below ``limit``."""

    name: str
    label: str
    limit: float | None


# Segment edges and display labels used by the dashboard (天 means days).
PLAY_DAY_BINS = Bins(
    (0, 1, 3, 7, 14, 9999), ("1天", "2-3天", "4-7天", "8-14天", "15天+")
)
SPIN_BINS = Bins(
    (0, 100, 500, 2000, 10000, 99999999),
    ("1-100", "101-500", "501-2000", "2001-10000", "10000+"),
)
RTP_BINS = Bins(
    (-0.001, 0.5, 0.8, 0.9, 0.95, 1.0, 1.1, 1.25, 9999),
    ("<50%", "50-80%", "80-90%", "90-95%", "95-100%", "100-110%", "110-125%", ">125%"),
)
GAP_BINS = Bins(
    (6, 13, 20, 30, 60, 9999), ("7-13天", "14-20天", "21-30天", "31-60天", "60天+")
)

# The crosstab study uses the same segments with smaller upper bounds.
STUDY_PLAY_DAY_BINS = PLAY_DAY_BINS.up_to(999)
STUDY_SPIN_BINS = SPIN_BINS.up_to(9999999)

# The dashboard's exit types from worst to best, and its next-day retention labels.
EXIT_TYPES = (
    ExitType("busted", "輸光 (WinRatio < 0.1)", 0.1),
    ExitType("heavy_loss", "重損 (0.1 ~ 0.5)", 0.5),
    ExitType("light_loss", "小輸 (0.5 ~ 1.0)", 1.0),
    ExitType("profit", "贏錢離場 (≥ 1.0)", None),
)
RETAINED = "留下(D+1)"
NOT_RETAINED = "未留下"

UNKNOWN_EXIT = "unknown"
EXIT_NAMES = [*(kind.name for kind in EXIT_TYPES), UNKNOWN_EXIT]


def exit_order(win_ratio: Column | str) -> Column:
    """Map a win ratio to an index into ``EXIT_NAMES``. Boundary values fall in the higher bin."""
    win_ratio = as_column(win_ratio)
    exit_index = when(win_ratio.isNull(), EXIT_NAMES.index(UNKNOWN_EXIT))
    for index, kind in enumerate(EXIT_TYPES[:-1]):
        exit_index = exit_index.when(win_ratio < kind.limit, index)
    return exit_index.otherwise(len(EXIT_TYPES) - 1)


def exit_name(exit_index: Column | str) -> Column:
    return get(lit(EXIT_NAMES), as_column(exit_index))


def exit_type(win_ratio: Column | str) -> Column:
    """Return the exit type name for a win ratio."""
    return exit_name(exit_order(win_ratio))


def outcome_label(retained: Column | str) -> Column:
    """Map a 0/1 next-day retention flag to its label, preserving nulls."""
    retained = as_column(retained)
    return when(retained == 1, RETAINED).when(retained == 0, NOT_RETAINED)
