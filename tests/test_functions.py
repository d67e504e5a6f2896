import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kopek.functions.dates import calendar_parts, iso_week_year, month_start, trailing_start, yesterday
from kopek.functions.display import FLOOR, ROUND, display_value
from kopek.functions.money import apply_markup, cut_to_cents, cut_to_units, exact_amount
from kopek.functions.text import campaign_tokens, contains_any_ci, first_term, strip_text
from pyspark.sql import types as T


def test_cuts_go_toward_zero(spark):
    df = spark.createDataFrame([(Decimal("-10.059"),), (Decimal("10.059"),), (Decimal("0.29"),)], "x decimal(18,6)")
    got = df.select(cut_to_cents("x").alias("c"), cut_to_units("x").alias("u")).collect()
    assert [(r.c, r.u) for r in got] == [(-1005, -10), (1005, 10), (29, 0)]


def test_exact_amount_takes_doubles_to_six_places_and_nan_to_null(spark):
    df = spark.createDataFrame([(0.29,), (float("nan"),), (None,), (26.456157,)], "x double")
    got = [r.a for r in df.select(exact_amount("x").alias("a")).collect()]
    assert got == [Decimal("0.290000"), None, None, Decimal("26.456157")]


def test_markup_multiplies_exactly_then_cuts(spark):
    df = spark.createDataFrame([(Decimal("0.10"),), (Decimal("0.05"),)], "x decimal(28,6)")
    got = [r.c for r in df.select(apply_markup("x", Decimal("1.32")).alias("c")).collect()]
    assert got == [13, 6]


def test_campaign_tokens(spark):
    df = spark.createDataFrame([("a_msk_b_search_x",), ("a_msk",), ("a__b_",), (None,)], "c string")
    got = df.select(*[v.alias(k) for k, v in campaign_tokens("c").items()]).collect()
    assert [tuple(r) for r in got] == [("msk", "search", "x"), ("msk", None, None), ("", "", None), (None, None, None)]


def test_case_folding_covers_cyrillic(spark):
    df = spark.createDataFrame([("c1_РКО_x",), ("workout",), ("Парковка",), ("brand",), (None,)], "c string")
    terms = ("rko", "stream", "рко")
    got = df.select(contains_any_ci("c", terms).alias("hit"), first_term("c", terms).alias("t")).collect()
    assert [(r.hit, r.t) for r in got] == [(True, "рко"), (True, "rko"), (True, "рко"), (False, None), (None, None)]


def test_strip_text_removes_every_occurrence(spark):
    df = spark.createDataFrame([("a-flayt-flayt",)], "c string")
    assert df.select(strip_text("c", "-flayt")).first()[0] == "a"


def test_calendar_parts_and_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2020, 12, 31),), (dt.date(2021, 1, 1),), (dt.date(2021, 1, 4),)], "date date")
    got = df.select(*[v.alias(k) for k, v in calendar_parts().items()], iso_week_year().alias("wy")).collect()
    assert [(r.year, r.week, r.weekday, r.wy) for r in got] == [(2020, 53, 3, 2020), (2021, 53, 4, 2020), (2021, 1, 0, 2021)]


def test_report_periods(spark):
    one = spark.range(1)
    as_of = F.lit(dt.date(2021, 1, 1))
    row = one.select(yesterday(as_of).alias("y"), month_start(as_of).alias("m"), trailing_start(as_of, 7).alias("t")).first()
    assert (row.y, row.m, row.t) == (dt.date(2020, 12, 31), dt.date(2020, 12, 1), dt.date(2020, 12, 25))


def test_display_rules(spark):
    df = spark.createDataFrame(
        [(246.91, 2.5, 3.5, Decimal("1234567.80"), 1234, -2.5)],
        "cps double, cps2 double, cps3 double, cost decimal(20,2), clicks bigint, vps double",
    )
    d = T.DoubleType()
    got = df.select(
        display_value(F.col("cps"), "cps", d, ROUND),
        display_value(F.col("cps"), "cps_day", d, FLOOR),
        display_value(F.col("cps2"), "cps", d, ROUND),
        display_value(F.col("cps3"), "cps_period", d, ROUND),
        display_value(F.col("cost"), "cost", T.DecimalType(20, 2), ROUND),
        display_value(F.col("clicks"), "clicks", T.LongType(), ROUND),
        display_value(F.col("vps"), "vps", d, ROUND),
        display_value(F.col("cost"), "cr_day", T.DecimalType(20, 2), ROUND),
    ).first()
    assert tuple(got) == ("247", "246", "2", "4", "1,234,567.80", "1,234", "-2", "1,234,567.80")


def test_named_filters(spark):
    from kopek.operators.filters import (
        drop_current_day, drop_earliest_day, exclude_matching, keep_matching, month_to_date,
        previous_day, since_date, stack_feeds, trailing_days,
    )

    days = [dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 6), dt.date(2021, 1, 7),
            dt.date(2021, 1, 13), dt.date(2021, 1, 14), dt.date(2021, 1, 15), None]
    df = spark.createDataFrame([(d,) for d in days], "date date")

    def got(frame):
        return sorted(r.date for r in frame.collect())

    as_of = "2021-01-14"
    assert got(previous_day(df, as_of)) == [dt.date(2021, 1, 13)]
    assert got(month_to_date(df, as_of)) == days[1:7]
    assert got(trailing_days(df, as_of)) == days[3:7]
    assert got(drop_current_day(df, as_of)) == [d for d in days if d and d != dt.date(2021, 1, 14)]
    assert got(since_date(df, "2021-01-07")) == days[3:7]
    text = spark.createDataFrame([("Google / CPC",), ("google / cpc",), ("РКО",), (None,)], "t string")
    assert [r.t for r in keep_matching(text, "t", "google / cpc", ignore_case=False).collect()] == ["google / cpc"]
    assert [r.t for r in exclude_matching(text, "t", ("рко",)).collect()] == ["Google / CPC", "google / cpc"]
    dated = spark.createDataFrame([("2020-02-24",), ("2020-02-24",), ("2020-02-25",), (None,)], "date string")
    assert [r.date for r in drop_earliest_day(dated).collect()] == ["2020-02-25"]
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2,)], "n int")
    assert sorted(tuple(r) for r in stack_feeds(a, b).collect()) == [(1, "x"), (2, None)]


def test_report_dates(spark):
    from kopek.functions.dates import report_dates

    row = spark.range(1).select(*[c.alias(k) for k, c in report_dates("2021-01-14").items()]).first()
    assert tuple(row) == (dt.date(2021, 1, 14), dt.date(2021, 1, 13), dt.date(2021, 1, 7), dt.date(2021, 1, 1))
