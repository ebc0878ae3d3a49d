"""Trading-day lookups against the market calendar."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, sequence, struct, when

from quoteloom.operators.joins import broadcast_if_small

_ONE_DAY = timedelta(days=1)
_PLACEHOLDER_DATE = date(2000, 1, 1)


class TradingDays:
    """Trading days from a calendar table (`cal_date`, `is_open`). Dates missing from the table are treated as closed.

    The calendar has one row per day, so it stays small regardless of the number of quotes.
    """

    def __init__(self, calendar: DataFrame):
        self._open_days = open_days(calendar)
        first_open, last_open = self._open_days.agg(
            F.min("open_day"), F.max("open_day")
        ).first()
        self._eve = lit((first_open or _PLACEHOLDER_DATE) - _ONE_DAY)
        self._morrow = lit((last_open or _PLACEHOLDER_DATE) + _ONE_DAY)

    def locate(self, df: DataFrame, date_col: str, output_col: str) -> DataFrame:
        """Add a struct with the position of `date_col` in the trading calendar, or null if the date is null.

        `n_before` and `n_through` count the trading days up to the date, exclusive and inclusive respectively.
        `previous_open` and `next_open` are the nearest trading days before and after it.
        """
        keyed = df.withColumn("_day", self._clamp(col(date_col)))
        return keyed.join(self._places.toDF("_day", output_col), "_day", "left").drop(
            "_day"
        )

    def spread(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Explode each row into one row per `open_day` from `start` to `end` inclusive. Requires `start <= end`."""
        days = df.withColumn(
            "open_day", explode(sequence(self._clamp(start), self._clamp(end)))
        )
        return days.join(self._open_days, "open_day", "left_semi")

    @cached_property
    def _places(self) -> DataFrame:
        """Lookup table of calendar positions, from the day before the first trading day to the day after the last."""
        date_window = Window.orderBy("day")
        preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
        following_window = Window.orderBy(desc("day")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        position = struct(
            count("open_day").over(preceding_window).alias("n_before"),
            count("open_day").over(date_window).alias("n_through"),
            F.max("open_day").over(preceding_window).alias("previous_open"),
            F.min("open_day").over(following_window).alias("next_open"),
        )
        date_spine = self._open_days.sparkSession.tvf.explode(
            sequence(self._eve, self._morrow)
        ).toDF("day")
        days = date_spine.join(self._open_days, col("day") == col("open_day"), "left")
        return broadcast_if_small(days.select("day", position.alias("place")))

    def _clamp(self, day: Column) -> Column:
        # All dates before the first trading day share one calendar position, as do all dates after the last.
        return (
            when(day < self._eve, self._eve)
            .when(day > self._morrow, self._morrow)
            .otherwise(day)
        )


def open_days(calendar: DataFrame) -> DataFrame:
    return calendar.filter("is_open").select(col("cal_date").alias("open_day"))
