"""Default calendars for the models. Any table with the same schema can be used instead."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Brazilian holidays and sales events that affect demand on the same day and the next.
HOLIDAYS = {
    "Ano Novo": ["2017-01-01", "2018-01-01"],
    "Carnaval": ["2016-02-08", "2017-02-27", "2018-02-12"],
    "Tiradentes": ["2016-04-21", "2017-04-21"],
    "Dia do Trabalhador": ["2016-05-01", "2017-05-01"],
    "Independência": ["2016-09-07", "2017-09-07"],
    "Nossa Senhora Aparecida": ["2016-10-12", "2017-10-12"],
    "Finados": ["2016-11-02", "2017-11-02"],
    "Proclamação da República": ["2016-11-15", "2017-11-15"],
    "Black Friday": ["2016-11-25", "2017-11-24"],
    "Natal": ["2016-12-25", "2017-12-25"],
}

# Known events that explain demand anomalies on their dates.
EVENTS = {
    "New Year": ["2018-01-01"],
    "Carnaval": ["2017-02-27", "2017-02-28", "2017-03-01"],
    "Independence Day": ["2017-09-07"],
    "Nossa Senhora Aparecida": ["2017-10-12"],
    "Finados": ["2017-11-02"],
    "Republic Day": ["2017-11-15"],
    "Black Friday": ["2016-11-25", "2017-11-24"],
    "Christmas": ["2016-12-25", "2017-12-25"],
    "Post-Christmas": ["2016-12-26", "2017-12-26"],
}


def _build_calendar(
    spark: SparkSession, dates: Mapping[str, Sequence[str]]
) -> DataFrame:
    entries = [
        struct(lit(name), lit(day).cast("date"))
        for name in dates
        for day in dates[name]
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*entries)))


def holiday_calendar(spark: SparkSession) -> DataFrame:
    """Return each ``holiday`` with its date ``ds`` and the day offsets of its effect window."""
    return (
        _build_calendar(spark, HOLIDAYS)
        .toDF("holiday", "ds")
        .withColumns({"lower_window": lit(0), "upper_window": lit(1)})
    )


def event_calendar(spark: SparkSession) -> DataFrame:
    """Return one row per ``event`` and ``order_date``."""
    return _build_calendar(spark, EVENTS).toDF("event", "order_date")
