"""Time periods and windows in epoch milliseconds, independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    unix_millis,
)

from feedlens.functions.columns import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def period_start(epoch_ms: ColumnOrName, period_ms: int) -> Column:
    """Floor `epoch_ms` to the start of its epoch-aligned period. Handles times before 1970."""
    epoch_ms = as_column(epoch_ms)
    return epoch_ms - pmod(epoch_ms, lit(period_ms))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_millis(timestamp) / DAY_MS).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return floor(pmod(unix_millis(timestamp), lit(DAY_MS)) / HOUR_MS).cast("int")


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows [end - length, end) ending at every multiple of the slide, plus an offset.

    A pane spans one slide interval. Each window is a whole number of panes, so metrics are
    pre-aggregated per pane and only the partial sums are replicated across windows.
    """

    length_ms: int
    slide_ms: int
    offset_ms: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.length_ms or self.length_ms % self.slide_ms:
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )
        if not 0 <= self.offset_ms < self.slide_ms:
            raise ValueError("the offset must lie within one slide")

    @property
    def overlap_ms(self) -> int:
        """Window overlap: how long a pane keeps contributing to new windows after it ends."""
        return self.length_ms - self.slide_ms

    def pane_end(self, timestamp: ColumnOrName) -> Column:
        """Return the end of the pane containing `timestamp`, also the end of its first window."""
        start = period_start(unix_millis(timestamp) - self.offset_ms, self.slide_ms)
        return start + (self.offset_ms + self.slide_ms)

    def ends_covering(self, pane_end: ColumnOrName) -> Column:
        """Return an array of the end times of all windows containing the pane."""
        pane_end = as_column(pane_end)
        return sequence(pane_end, pane_end + self.overlap_ms, lit(self.slide_ms))


EVERY_SECOND = SlidingWindows(SECOND_MS, SECOND_MS)
EVERY_HALF_MINUTE = SlidingWindows(30 * SECOND_MS, 30 * SECOND_MS)
EVERY_FIVE_MINUTES = SlidingWindows(5 * MINUTE_MS, 5 * MINUTE_MS)
LAST_FIVE_MINUTES = SlidingWindows(5 * MINUTE_MS, 30 * SECOND_MS)
