"""USD/IDR exchange-rate series: the day's quote, pinned rates, latest, trend, history, calendar.

Quotes are ordered newest first by ``created_at`` then ``id`` (null times
last). A day's quote is its latest; a day without one gets no rate, never the
previous day's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenun.operators.ordinals import with_ordinal



def newest_first() -> list[Column]:
    """Quote order: ``created_at`` then ``id``, both descending, null times last."""
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc()]


def rate_spread_value(sell: Column, buy: Column) -> Column:
    """Sell minus buy when both are present and non-zero, else null."""
    ok = sell.isNotNull() & buy.isNotNull() & (sell != F.lit(0)) & (buy != F.lit(0))
    return F.when(ok, sell - buy).cast(DecimalType(11, 2))


def rate_spread(rates: DataFrame) -> DataFrame:
    return rates.select(
        "id", "sell_rate", "buy_rate",
        rate_spread_value(F.col("sell_rate"), F.col("buy_rate")).alias("spread"),
    )


def daily_rates(rates: DataFrame) -> DataFrame:
    """One quote per calendar day: the latest that day, ties to the larger id.

    A grouped ``max`` over a ``(created_at, id, ...)`` struct picks it with a
    partial aggregate, so no day's quotes are sorted on one task.
    """
    best = (
        rates.filter(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.max(F.struct("created_at", "id", "sell_rate", "buy_rate")).alias("q"))
    )
    return best.select(
        "day", F.col("q.id").alias("id"), F.col("q.sell_rate").alias("sell_rate"),
        F.col("q.buy_rate").alias("buy_rate"), F.col("q.created_at").alias("created_at"),
    )


def rate_on_date(docs: DataFrame, rates: DataFrame, date_col: str = "created_at") -> DataFrame:
    """Add ``rate_day``, ``rate_id`` and ``sell_rate`` of the quote of exactly that day.

    The daily table has at most one row per calendar day, so its size is
    bounded by the span of the series, not by the data; it is broadcast.
    """
    daily = daily_rates(rates).select(
        F.col("day").alias("_day"), F.col("id").alias("_rate_id"), F.col("sell_rate").alias("_sell")
    )
    pinned = docs.withColumn("rate_day", F.to_date(F.col(date_col)))
    joined = pinned.join(F.broadcast(daily), pinned["rate_day"] == daily["_day"], "left")
    return joined.drop("_day").withColumnRenamed("_rate_id", "rate_id").withColumnRenamed(
        "_sell", "sell_rate"
    )


def latest_rate(rates: DataFrame) -> DataFrame:
    """The newest quote with its sell-rate change against the previous quote."""
    top = rates.orderBy(*newest_first()).limit(2)
    pos = F.row_number().over(Window.orderBy(*newest_first()))
    ranked = top.withColumn("_pos", pos)
    # Fold the (at most) two quotes into one row without a join.
    pair = ranked.agg(
        F.max(F.when(F.col("_pos") == 1, F.struct("id", "created_at", "sell_rate", "buy_rate"))).alias("q"),
        F.max(F.when(F.col("_pos") == 2, F.col("sell_rate"))).alias("_prev_sell"),
    ).filter(F.col("q").isNotNull())
    change = (F.col("q.sell_rate") - F.col("_prev_sell")).cast(DecimalType(11, 2))
    direction = (
        F.when(F.col("change") > 0, F.lit("up"))
        .when(F.col("change") < 0, F.lit("down"))
        .when(F.col("change") == 0, F.lit("flat"))
    )
    return pair.select(
        F.col("q.id").alias("id"), F.col("q.created_at").alias("created_at"),
        F.col("q.sell_rate").alias("sell_rate"), F.col("q.buy_rate").alias("buy_rate"),
        change.alias("change"),
    ).withColumn("direction", direction)


def rate_trend(rates: DataFrame, n: int = 8) -> DataFrame:
    """The last ``n`` quotes, oldest first, with the sell rate scaled to their range."""
    top = rates.orderBy(*newest_first()).limit(n)
    oldest_first = Window.orderBy(F.col("created_at").asc_nulls_first(), F.col("id").asc())
    whole = Window.partitionBy(F.lit(1))
    v = F.coalesce(F.col("sell_rate"), F.lit(0)).cast("double")
    lo = F.min(v).over(whole)
    hi = F.max(v).over(whole)
    span = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
    return top.select(
        F.row_number().over(oldest_first).cast("int").alias("position"),
        "id", "created_at", "sell_rate",
        ((v - lo) / span).alias("scaled"),
    )


def rate_history(rates: DataFrame) -> DataFrame:
    """All quotes newest first with position, spread and a flag on the latest."""
    numbered = with_ordinal(rates, newest_first(), name="position")
    return numbered.select(
        "position", "id", "created_at", "sell_rate", "buy_rate",
        rate_spread_value(F.col("sell_rate"), F.col("buy_rate")).alias("spread"),
        (F.col("position") == 1).alias("is_latest"),
    )


def rate_calendar(rates: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Every day of the whole months from ``first_month`` to ``last_month``, with quote flags."""
    spark = rates.sparkSession
    start = first_month.replace(day=1)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.last_day(F.lit(last_month)))).alias("day")
    )
    quote_day = F.to_date("created_at")
    quoted = (
        rates.filter(quote_day.between(F.lit(start), F.last_day(F.lit(last_month))))
        .select(quote_day.alias("_day"))
        .distinct()
    )
    joined = days.join(quoted, days["day"] == quoted["_day"], "left")
    return joined.select(
        "day",
        (F.dayofweek("day") - 1).cast("int").alias("weekday"),
        quoted["_day"].isNotNull().alias("has_rate"),
    )


def with_rate(docs: DataFrame, rates: DataFrame, key: str = "rate_id") -> DataFrame:
    """Add ``sell_rate`` and ``buy_rate`` of the quote pinned by ``key`` (null when unknown)."""
    quotes = rates.select(F.col("id").alias("_quote_id"), "sell_rate", "buy_rate")
    joined = docs.join(quotes, docs[key] == quotes["_quote_id"], "left")
    return joined.drop("_quote_id")
