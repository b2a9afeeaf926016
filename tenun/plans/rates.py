"""Exchange-rate jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenun.operators import rates as ops
from tenun.sources.tables import Tables


def rate_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per quote: sell minus buy, null unless both are present and non-zero."""
    return ops.rate_spread(Tables(spark, folder).rates)


RATE_SPREAD_SQL = """
SELECT id, sell_rate, buy_rate,
       CASE WHEN sell_rate <> 0 AND buy_rate <> 0 THEN (sell_rate - buy_rate)::DECIMAL(11,2) END
         AS spread
FROM rates
""".strip()


def daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """One quote per calendar day: the day's latest."""
    return ops.daily_rates(Tables(spark, folder).rates)


DAILY_RATES_SQL = """
SELECT day, id, sell_rate, buy_rate, created_at FROM (
  SELECT created_at::DATE AS day, *,
         row_number() OVER (PARTITION BY created_at::DATE ORDER BY created_at DESC, id DESC) AS rn
  FROM rates WHERE created_at IS NOT NULL)
WHERE rn = 1
""".strip()


def rate_on_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each contract pinned to the quote of its contract date, that exact day only."""
    t = Tables(spark, folder)
    pinned = ops.rate_on_date(t.contracts.select("id", "created_at"), t.rates, "created_at")
    return pinned.select("id", "rate_day", "rate_id", "sell_rate")


RATE_ON_DATE_SQL = """
WITH daily AS (
  SELECT day, id, sell_rate FROM (
    SELECT created_at::DATE AS day, id, sell_rate,
           row_number() OVER (PARTITION BY created_at::DATE ORDER BY created_at DESC, id DESC) AS rn
    FROM rates WHERE created_at IS NOT NULL) WHERE rn = 1)
SELECT c.id, c.created_at::DATE AS rate_day, d.id AS rate_id, d.sell_rate
FROM contracts c LEFT JOIN daily d ON d.day = c.created_at::DATE
""".strip()


def latest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The newest quote with the change of its sell rate against the previous quote."""
    return ops.latest_rate(Tables(spark, folder).rates)


LATEST_RATE_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS pos FROM rates),
p AS (
  SELECT a.id, a.created_at, a.sell_rate, a.buy_rate, (a.sell_rate - b.sell_rate)::DECIMAL(11,2) AS change
  FROM o a LEFT JOIN o b ON b.pos = 2 WHERE a.pos = 1)
SELECT *, CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down'
               WHEN change = 0 THEN 'flat' END AS direction
FROM p
""".strip()


def rate_trend(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """The last ``n`` quotes, oldest first, with the sell rate scaled to their range."""
    return ops.rate_trend(Tables(spark, folder).rates, n)


RATE_TREND_SQL = """
WITH top AS (
  SELECT * FROM rates ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 8),
v AS (SELECT *, coalesce(sell_rate, 0)::DOUBLE AS v FROM top),
r AS (SELECT *, min(v) OVER () AS lo, max(v) OVER () AS hi FROM v)
SELECT (row_number() OVER (ORDER BY created_at ASC NULLS FIRST, id ASC))::INTEGER AS position,
       id, created_at, sell_rate,
       (v - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END AS scaled
FROM r
""".strip()


def rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """All quotes newest first with position, spread and the latest flagged."""
    return ops.rate_history(Tables(spark, folder).rates)


RATE_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS position,
       id, created_at, sell_rate, buy_rate,
       CASE WHEN sell_rate <> 0 AND buy_rate <> 0 THEN (sell_rate - buy_rate)::DECIMAL(11,2) END
         AS spread,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) = 1 AS is_latest
FROM rates
""".strip()


def rate_calendar(spark: SparkSession, folder: str,
                  first_month: dt.date = dt.date(2025, 11, 1),
                  last_month: dt.date = dt.date(2026, 2, 1)) -> DataFrame:
    """A day-by-day calendar over whole months with weekday and whether a quote exists."""
    return ops.rate_calendar(Tables(spark, folder).rates, first_month, last_month)


RATE_CALENDAR_SQL = """
WITH days AS (
  SELECT unnest(generate_series(DATE '2025-11-01', DATE '2026-02-28', INTERVAL 1 DAY))::DATE AS day),
q AS (SELECT DISTINCT created_at::DATE AS day FROM rates WHERE created_at IS NOT NULL)
SELECT d.day, dayofweek(d.day)::INTEGER AS weekday, q.day IS NOT NULL AS has_rate
FROM days d LEFT JOIN q ON q.day = d.day
""".strip()
