"""Small hand-made feeds for tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from kopek.sources.tables import FEED_SCHEMAS, Feeds

EXPORT = dt.datetime(2021, 1, 14, 5, 0)


def _rows(feed: str, rows: list[dict]) -> list[tuple]:
    names = FEED_SCHEMAS[feed].names
    out = []
    for r in rows:
        r = {"exported_at": EXPORT, **r}
        out.append(tuple(r.get(n) for n in names))
    return out


def direct_row(**kw) -> dict:
    base = dict(date="2021-01-13", campaign_name="C1_msk_ad_search_x", ad_group_id=1, device="DESKTOP",
                source="yandex", placement="поиск", product="Кредиты", impressions=10, clicks=1, cost=1.0)
    return base | kw


def ga_row(**kw) -> dict:
    base = dict(date="2021-01-13 00:00:00", source_medium="google / cpc", campaign_name="g1_msk_ad_search_x",
                device="desktop", source="google", placement="поиск", product="Кредиты",
                ga_impressions=10, ga_clicks=1, ga_cost=1.0)
    return base | kw


def crm_row(**kw) -> dict:
    base = dict(date="2021-01-13", campaign_name="c1_msk_ad_search_x", device="desktop", source="yandex",
                placement="поиск", product="Кредиты", goal=0, transactions=0, transaction_revenue=0.0)
    return base | kw


# The outcome feed drops its earliest day, so test feeds start with this row.
CRM_FIRST_DAY = crm_row(date="2020-01-01")


def make_feeds(spark: SparkSession, direct=(), ga=(), crm=(), crm_first=True) -> Feeds:
    crm = [CRM_FIRST_DAY, *crm] if crm_first else list(crm)
    return Feeds(
        spark.createDataFrame(_rows("direct_spend", list(direct)), FEED_SCHEMAS["direct_spend"]),
        spark.createDataFrame(_rows("ga_spend", list(ga)), FEED_SCHEMAS["ga_spend"]),
        spark.createDataFrame(_rows("crm_outcomes", list(crm)), FEED_SCHEMAS["crm_outcomes"]),
    )


def write_feeds(feeds: Feeds, folder: str) -> str:
    for name, df in feeds.by_name().items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
