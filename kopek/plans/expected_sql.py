"""Expected results in SQL for the report queries, in DuckDB's dialect.

Each constant states what one query returns for the run day 2021-01-14 and
the history floor 2020-03-01, over the three raw feed tables registered as
views by name.  The SQL is written independently of the Spark plans, in the
most literal form (joins where the rules say "match", full recomputation),
so that tests can compare the Spark jobs against it.
"""

from __future__ import annotations

AS_OF = "DATE '2021-01-14'"
HISTORY_FROM = "DATE '2020-03-01'"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _kpis(c: str, k: str, g: str, t: str, r: str, suffix: str = "", coarse: bool = False, corrected: bool = False) -> str:
    """KPI expressions over integer cents C, clicks K, goals G, sales T, revenue R."""
    if corrected:
        cpc = f"CASE WHEN {k} = 0 THEN NULL ELSE ({c} // {k})::DOUBLE / 100 END"
        cps_zero = f"{c}::DOUBLE / 100"
    else:
        cpc = (
            f"CASE WHEN {k} = 0 THEN ({c}::HUGEINT * 1000000)::DOUBLE "
            f"ELSE (({c}::HUGEINT * 100000000) // ({k}::HUGEINT * 100000000 + 1))::DOUBLE / 100 END"
        )
        cps_zero = f"({c} // 100)::DOUBLE / 100"
    if coarse:
        vps = f"CASE WHEN {r} = 0 THEN 0.0 ELSE (({c}::HUGEINT * 100) // {r})::DOUBLE / 10 END"
    else:
        vps = f"CASE WHEN {r} = 0 THEN 0.0 ELSE (({c}::HUGEINT * 1000) // {r})::DOUBLE / 100 END"
    return ",\n       ".join(
        [
            f"{cpc} AS cpc{suffix}",
            f"CASE WHEN {k} = 0 THEN 0.0 ELSE (({g}::HUGEINT * 10000) // {k})::DOUBLE / 100 END AS cr{suffix}",
            f"(CASE WHEN {g} = 0 THEN {c} // 100 ELSE {c} // (100 * {g}) END)::BIGINT AS cpo{suffix}",
            f"CASE WHEN {t} = 0 THEN {cps_zero} ELSE ({c} // {t})::DOUBLE / 100 END AS cps{suffix}",
            f"{vps} AS vps{suffix}",
        ]
    )


def _cost(cents: str) -> str:
    return f"({cents}::DECIMAL(20,0) * 0.01)::DECIMAL(20,2)"


FEEDS = ("direct_spend", "ga_spend", "crm_outcomes")


def _feeds_cte(corrected: bool = False, src: dict | None = None, as_of: str = AS_OF, crm_keep: str | None = None) -> str:
    """Loads of the three feeds and the fact rows, as CTEs.

    ``src`` replaces a feed table by a subquery (rows seen by an earlier
    run); ``crm_keep`` replaces the outcome feed's first-day condition.
    """
    src = {t: t for t in FEEDS} | (src or {})
    if crm_keep is None:
        crm_keep = "NOT contains(c.date, (SELECT min(date) FROM crm_src))"
    if corrected:
        dims = "coalesce(device, '0') AS device, coalesce(source, '0') AS source, coalesce(placement, '0') AS placement, coalesce(product, '0') AS product"
        key_filter = "date IS NOT NULL AND campaign_name IS NOT NULL"
        crm_campaign = "replace(lower(campaign_name), '-flayt', '')"
        crm_device = "lower(device)"
    else:
        dims = "device, source, placement, product"
        key_filter = (
            "date IS NOT NULL AND campaign_name IS NOT NULL AND device IS NOT NULL "
            "AND source IS NOT NULL AND placement IS NOT NULL AND product IS NOT NULL"
        )
        crm_campaign = "lower(campaign_name)"
        crm_device = "device"
    return f"""
direct_raw AS (
  SELECT date, campaign_name, {dims}, impressions, clicks, {_nan_null('cost')}::DECIMAL(18,6) AS cost
  FROM {src['direct_spend']}
),
direct_groups AS (
  SELECT date, campaign_name, device, source, placement, product,
         coalesce(sum(coalesce(impressions, 0)), 0)::BIGINT AS impressions,
         coalesce(sum(coalesce(clicks, 0)), 0)::BIGINT AS clicks,
         coalesce(sum(cost), 0)::DECIMAL(28,6) AS cost
  FROM direct_raw
  WHERE {key_filter}
  GROUP BY date, campaign_name, device, source, placement, product
),
direct_loaded AS (
  SELECT strptime(date, '%Y-%m-%d')::DATE AS date, lower(campaign_name) AS campaign, lower(device) AS device,
         source, placement, product, impressions, clicks, cost
  FROM direct_groups
),
ga_raw AS (
  SELECT date, source_medium, campaign_name, {dims}, ga_clicks, {_nan_null('ga_cost')}::DECIMAL(18,6) AS ga_cost
  FROM {src['ga_spend']}
),
ga_groups AS (
  SELECT date, campaign_name, device, source, placement, product,
         coalesce(sum(coalesce(ga_clicks, 0)), 0)::BIGINT AS clicks,
         coalesce(sum(ga_cost), 0) AS raw_cost
  FROM ga_raw
  WHERE contains(source_medium, 'google / cpc') AND {key_filter}
  GROUP BY date, campaign_name, device, source, placement, product
),
ga_loaded AS (
  SELECT strptime(replace(date, ' 00:00:00', ''), '%Y-%m-%d')::DATE AS date,
         replace(lower(campaign_name), '-flayt', '') AS campaign, lower(device) AS device,
         source, placement, product, clicks,
         trunc(raw_cost * 1.32 * 100)::BIGINT AS cost_cents
  FROM ga_groups
),
crm_src AS (SELECT * FROM {src['crm_outcomes']}),
crm_loaded AS (
  SELECT strptime(c.date, '%Y-%m-%d')::DATE AS date, {crm_campaign} AS campaign, {crm_device} AS device,
         source, placement, product, goal AS goals, transactions,
         {_nan_null('transaction_revenue')}::DECIMAL(18,6) AS revenue
  FROM crm_src c
  WHERE c.date IS NOT NULL AND {crm_keep}
),
fact_rows AS (
  SELECT date, campaign, device, source, placement, product, impressions, clicks,
         trunc(cost * 100)::BIGINT AS cost_cents, 0::BIGINT AS goals, 0::BIGINT AS transactions, 0::BIGINT AS revenue,
         'direct' AS origin
  FROM direct_loaded
  UNION ALL
  SELECT date, campaign, device, source, placement, product, 0, clicks, cost_cents, 0, 0, 0, 'ga'
  FROM ga_loaded
  UNION ALL
  SELECT date, campaign, device, source, placement, product, 0, 0, 0,
         coalesce(goals, 0), coalesce(transactions, 0), coalesce(trunc(revenue)::BIGINT, 0), 'crm'
  FROM crm_loaded
),
facts AS (
  SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
         weekofyear(date)::INT AS week, isoyear(date)::INT AS week_year, (isodow(date) - 1)::INT AS weekday,
         campaign, coalesce(device, '0') AS device, coalesce(source, '0') AS source,
         coalesce(placement, '0') AS placement, coalesce(product, '0') AS product,
         impressions::BIGINT AS impressions, clicks::BIGINT AS clicks, cost_cents::BIGINT AS cost_cents,
         goals::BIGINT AS goals, transactions::BIGINT AS transactions, revenue::BIGINT AS revenue, origin
  FROM fact_rows
  WHERE campaign IS NOT NULL
    AND NOT (contains(lower(campaign), 'rko') OR contains(lower(campaign), 'stream') OR contains(lower(campaign), 'рко'))
    AND {'date < ' + as_of if corrected else 'date <> ' + as_of}
)"""


_REPORTING_CTE = f"""
reporting AS (
  SELECT date, year, month, day, week, week_year, weekday, campaign, device, source, placement,
         CASE WHEN contains(lower(campaign), 'koronavirus') THEN 'коронавирус' ELSE product END AS product,
         impressions, clicks, cost_cents, goals, transactions, revenue,
         string_split(campaign, '_')[2] AS geo,
         string_split(campaign, '_')[4] AS campaign_type,
         string_split(campaign, '_')[5] AS campaign_subtype
  FROM facts
  WHERE date >= {HISTORY_FROM}
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_BASE = _with(_feeds_cte(), _REPORTING_CTE)
_BASE_CORRECTED = _with(_feeds_cte(corrected=True), _REPORTING_CTE)

_MEASURES_OUT = (
    "clicks::BIGINT AS clicks, " + _cost("cost_cents") + " AS cost, goals::BIGINT AS goals, "
    "transactions::BIGINT AS transactions, revenue::BIGINT AS revenue"
)


def _report(keys: str, where: str = "TRUE", order: str = "", coarse: bool = False, base: str = _BASE,
            corrected: bool = False, source: str = "reporting", extra: str = "") -> str:
    order_sql = f"\nORDER BY {order}" if order else ""
    return f"""{base},
sums AS (
  SELECT {keys}, sum(clicks) AS clicks, sum(cost_cents) AS cost_cents, sum(goals) AS goals,
         sum(transactions) AS transactions, sum(revenue) AS revenue{extra}
  FROM {source}
  WHERE {where}
  GROUP BY {keys}
)
SELECT {keys}, {_MEASURES_OUT},
       {_kpis('cost_cents', 'clicks', 'goals', 'transactions', 'revenue', coarse=coarse, corrected=corrected)}
FROM sums{order_sql}"""


YESTERDAY = f"({AS_OF} - INTERVAL 1 DAY)::DATE"
MONTH_START = f"date_trunc('month', {YESTERDAY})::DATE"
WEEK_START = f"({AS_OF} - INTERVAL 7 DAY)::DATE"

_FACT_COLUMNS = (
    "date, year, month, day, week, weekday, campaign, device, source, placement, product, "
    "impressions, clicks, " + _cost("cost_cents") + " AS cost, goals, transactions, revenue"
)
_FACT_COLUMNS_CORRECTED = (
    "date, year, month, day, week, week_year, weekday, campaign, device, source, placement, product, "
    "impressions, clicks, " + _cost("cost_cents") + " AS cost, goals, transactions, revenue"
)

LOAD_DIRECT_FEED_SQL = _with(_feeds_cte()) + "\nSELECT * FROM direct_loaded"

LOAD_GA_FEED_SQL = _with(_feeds_cte()) + (
    "\nSELECT date, campaign, device, source, placement, product, clicks, "
    + _cost("cost_cents")
    + " AS cost FROM ga_loaded"
)

LOAD_CRM_FEED_SQL = _with(_feeds_cte()) + "\nSELECT * FROM crm_loaded"

FACT_TABLE_SQL = _BASE + f"""
SELECT {_FACT_COLUMNS},
       {_kpis('cost_cents', 'clicks', 'goals', 'transactions', 'revenue')}
FROM facts"""

FACT_TABLE_CORRECTED_SQL = _BASE_CORRECTED + f"""
SELECT {_FACT_COLUMNS_CORRECTED},
       {_kpis('cost_cents', 'clicks', 'goals', 'transactions', 'revenue', corrected=True)}
FROM facts"""

REPORTING_FACTS_SQL = _BASE + f"""
SELECT {_FACT_COLUMNS},
       {_kpis('cost_cents', 'clicks', 'goals', 'transactions', 'revenue')},
       geo, campaign_type, campaign_subtype
FROM reporting"""

CAMPAIGN_TOKENS_SQL = _BASE + """
SELECT campaign, any_value(geo) AS geo, any_value(campaign_type) AS campaign_type,
       any_value(campaign_subtype) AS campaign_subtype, count(*)::BIGINT AS rows
FROM reporting
GROUP BY campaign"""

CALENDAR_PARTS_SQL = _BASE + """
SELECT DISTINCT date, year, month, day, week, weekday, week_year AS iso_year
FROM reporting"""

DAILY_REPORT_SQL = _report("date, weekday", order="date DESC")
DAILY_YANDEX_REPORT_SQL = _report("date, weekday", "contains(lower(source), 'yandex')", "date DESC", coarse=True)
DAILY_GOOGLE_REPORT_SQL = _report("date, weekday", "contains(lower(source), 'google')", "date DESC")
SOURCE_MTD_REPORT_SQL = _report("source", f"date >= {MONTH_START}", "source DESC")
PRODUCT_DAY_REPORT_SQL = _report("date, product", f"date = {YESTERDAY}", "date DESC, product")
PRODUCT_MTD_REPORT_SQL = _report("product", f"date >= {MONTH_START}", "cost DESC, product")
UNCLASSIFIED_REPORT_SQL = _report(
    "source, campaign",
    f"date = {YESTERDAY} AND contains(lower(product), 'нд') AND NOT contains(lower(product), 'брендовые')",
    "cost DESC, source, campaign",
)
UNCLASSIFIED_REPORT_CORRECTED_SQL = _report(
    "source, campaign", f"date = {YESTERDAY} AND product = 'НД'", "cost DESC, source, campaign"
)
WEEKLY_REPORT_SQL = _report("year, week", order="first_date DESC", extra=", min(date) AS first_date")
WEEKLY_REPORT_ISO_YEAR_SQL = _report(
    "year, week", order="year DESC, week DESC",
    source="(SELECT * EXCLUDE (year), week_year AS year FROM reporting)",
)
MONTHLY_REPORT_SQL = _report("year, month", order="year DESC, month DESC")
MONTHLY_CUBE_SQL = f"""{_BASE},
sums AS (
  SELECT year, month, source, placement, product, device, count(DISTINCT campaign) AS campaigns,
         sum(clicks) AS clicks, sum(cost_cents) AS cost_cents, sum(goals) AS goals,
         sum(transactions) AS transactions, sum(revenue) AS revenue
  FROM reporting
  GROUP BY year, month, CUBE (source, placement, product, device)
)
SELECT year, month, source, placement, product, device, campaigns, {_MEASURES_OUT},
       {_kpis('cost_cents', 'clicks', 'goals', 'transactions', 'revenue')}
FROM sums"""
CPO_CHANGE_DRIVERS_SQL = f"""{_BASE},
monthly AS (
  SELECT date_trunc('month', date)::DATE AS m, source, product, campaign, sum(cost_cents)::BIGINT AS c, sum(goals)::BIGINT AS g
  FROM reporting
  GROUP BY ALL
),
totals AS (SELECT m, sum(c)::DOUBLE / 100 AS c, sum(g)::DOUBLE AS g FROM monthly GROUP BY m),
months AS (
  SELECT a.m AS m, b.c AS c0, b.g AS g0, a.g AS g1
  FROM totals a JOIN totals b ON b.m = a.m - INTERVAL 1 MONTH
  WHERE a.g > 0 AND b.g > 0
),
pairs AS (
  SELECT coalesce(n.m, (b.m + INTERVAL 1 MONTH)::DATE) AS m, coalesce(n.source, b.source) AS source,
         coalesce(n.product, b.product) AS product, coalesce(n.campaign, b.campaign) AS campaign,
         coalesce(b.c, 0) AS cb, coalesce(n.c, 0) AS cn, coalesce(b.g, 0) AS gb, coalesce(n.g, 0) AS gn
  FROM monthly n FULL OUTER JOIN monthly b
    ON b.m = n.m - INTERVAL 1 MONTH AND b.source = n.source AND b.product = n.product AND b.campaign = n.campaign
)
SELECT year(m)::INT AS year, month(m)::INT AS month, source, product, campaign, {_cost('cb')} AS cost_before, {_cost('cn')} AS cost,
       gb AS goals_before, gn AS goals,
       (cn::DOUBLE / 100 - c0 / g0 * gn) / g1 - (cb::DOUBLE / 100 - c0 / g0 * gb) / g0 AS effect
FROM pairs JOIN months USING (m)"""
SPEND_ALERTS_SQL = f"""{_BASE},
daily AS (
  SELECT campaign, date, sum(cost_cents)::BIGINT AS c FROM reporting WHERE date <= {YESTERDAY} GROUP BY ALL
),
calendar AS (
  SELECT campaign, unnest(generate_series(min(date), {YESTERDAY}, INTERVAL 1 DAY))::DATE AS date FROM daily GROUP BY campaign
),
days AS (
  SELECT campaign, date, coalesce(c, 0)::DOUBLE AS c, row_number() OVER (PARTITION BY campaign ORDER BY date) AS n
  FROM calendar LEFT JOIN daily USING (campaign, date)
),
usual AS (
  SELECT d.campaign, d.date, d.n, d.c, median(p.c) AS usual
  FROM days d JOIN days p ON p.campaign = d.campaign AND p.n BETWEEN d.n - 28 AND d.n - 1
  WHERE d.n > 28
  GROUP BY ALL
),
spreads AS (
  SELECT u.campaign, u.date, u.c, u.usual, median(abs(p.c - u.usual)) AS spread
  FROM usual u JOIN days p ON p.campaign = u.campaign AND p.n BETWEEN u.n - 28 AND u.n - 1
  GROUP BY ALL
)
SELECT date, campaign, {_cost('c::BIGINT')} AS cost, (usual / 100)::DECIMAL(22,3) AS usual_cost,
       (spread / 100)::DECIMAL(23,4) AS usual_spread
FROM spreads
WHERE usual > 0 AND abs(c - usual) > 5 * spread"""
CAMPAIGN_DAY_REPORT_SQL = _report(
    "source, campaign", f"date = {YESTERDAY} AND NOT contains(lower(product), 'нд')", "cost DESC, source, campaign"
)
CAMPAIGN_WEEK_REPORT_SQL = _report(
    "source, campaign", f"date >= {WEEK_START} AND NOT contains(lower(product), 'нд')", "cost DESC, source, campaign"
)
GEO_TYPE_REPORT_SQL = _report("geo, campaign_type", f"date >= {MONTH_START}", "cost DESC, geo, campaign_type")
DETAIL_REPORT_SQL = _report(
    "date, year, month, week, day, weekday, campaign, device, source, placement, product", order="date DESC"
)

_DAY_FIGURES = ("clicks", "cost", "goals", "cpc", "cr", "cpo", "cps")
_ALL_FIGURES = ("clicks", "cost", "goals", "transactions", "revenue", "cpc", "cr", "cpo", "cps", "vps")


def _comparison(keys: tuple[str, ...], day_sql: str, period_sql: str, day_keys: tuple[str, ...], order: str) -> str:
    """Full outer join of two period reports, the literal form."""
    using = ", ".join(keys)
    day_cols = ", ".join(f"d.{f} AS {f}_day" for f in _DAY_FIGURES)
    period_cols = ", ".join(f"p.{f} AS {f}_period" for f in _ALL_FIGURES)
    key_cols = ", ".join(f"coalesce(d.{k}, p.{k}) AS {k}" for k in keys)
    dk = "".join(f", d.{k}" for k in day_keys)
    on = " AND ".join(f"d.{k} = p.{k}" for k in keys)
    return f"""SELECT {key_cols}{dk}, {day_cols}, {period_cols}
FROM ({day_sql}) d FULL OUTER JOIN ({period_sql}) p ON {on}
ORDER BY {order}"""


PRODUCT_COMPARISON_SQL = _comparison(
    ("product",), PRODUCT_DAY_REPORT_SQL, PRODUCT_MTD_REPORT_SQL, ("date",), "product"
)
_CAMPAIGN_ORDER = "cost_day DESC NULLS LAST, cost_period DESC NULLS LAST, source, campaign"
CAMPAIGN_COMPARISON_SQL = _comparison(
    ("source", "campaign"), CAMPAIGN_DAY_REPORT_SQL, CAMPAIGN_WEEK_REPORT_SQL, (), _CAMPAIGN_ORDER
)
CAMPAIGN_COMPARISON_CORRECTED_SQL = _comparison(
    ("source", "campaign"),
    _report("source, campaign", f"date = {YESTERDAY} AND product <> 'НД'"),
    _report("source, campaign", f"date >= {WEEK_START} AND date <= {YESTERDAY} AND product <> 'НД'"),
    (),
    _CAMPAIGN_ORDER,
)

REPORT_TOTALS_CHECK_SQL = _BASE + """,
totals AS (
  SELECT sum(clicks)::BIGINT AS clicks, """ + _cost("sum(cost_cents)") + """ AS cost, sum(goals)::BIGINT AS goals,
         sum(transactions)::BIGINT AS transactions, sum(revenue)::BIGINT AS revenue
  FROM reporting
)
SELECT r.report, t.clicks, t.cost, t.goals, t.transactions, t.revenue, TRUE AS matches
FROM totals t, (VALUES ('reporting_facts'), ('daily_report'), ('weekly_report'), ('monthly_report'), ('detail_report')) r(report)"""


def _validate(feed: str) -> str:
    date_text = "replace(date, ' 00:00:00', '')" if feed == "ga_spend" else "date"
    parsed = f"try_strptime({date_text}, '%Y-%m-%d')::DATE"
    null_key = "campaign_name IS NULL"
    if feed != "crm_outcomes":
        null_key += " OR device IS NULL OR source IS NULL OR placement IS NULL OR product IS NULL"
    first = "WHEN date = (SELECT min(date) FROM crm_outcomes) THEN 'first_crm_day'" if feed == "crm_outcomes" else ""
    paid = (
        "WHEN source_medium IS NULL OR NOT contains(source_medium, 'google / cpc') THEN 'not_paid'"
        if feed == "ga_spend" else ""
    )
    return f"""SELECT '{feed}' AS feed, CASE
    WHEN date IS NULL THEN 'null_date'
    WHEN {parsed} IS NULL THEN 'bad_date'
    {first}
    {paid}
    WHEN {null_key} THEN 'null_key'
    WHEN contains(lower(campaign_name), 'rko') OR contains(lower(campaign_name), 'stream')
         OR contains(lower(campaign_name), 'рко') THEN 'excluded_campaign'
    WHEN {parsed} = {AS_OF} THEN 'run_day'
    ELSE 'accepted' END AS reason
  FROM {feed}"""


VALIDATE_FEEDS_SQL = f"""SELECT feed, reason, count(*)::BIGINT AS rows
FROM ({_validate('direct_spend')} UNION ALL {_validate('ga_spend')} UNION ALL {_validate('crm_outcomes')})
WHERE reason <> 'accepted'
GROUP BY feed, reason"""

_FEED_COLUMNS = {
    "direct_spend": "date, campaign_name, ad_group_id, device, source, placement, product, impressions, clicks, cost, exported_at",
    "ga_spend": "date, source_medium, campaign_name, device, source, placement, product, ga_impressions, ga_clicks, ga_cost, exported_at",
    "crm_outcomes": "date, campaign_name, device, source, placement, product, goal, transactions, transaction_revenue, exported_at",
}


def _repeats(feed: str) -> str:
    cols = _FEED_COLUMNS[feed]
    return f"""SELECT '{feed}' AS feed, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeated_groups,
       coalesce(sum(n - 1) FILTER (WHERE n >= 2), 0)::BIGINT AS extra_rows
FROM (SELECT count(*) AS n FROM {feed} GROUP BY {cols})"""


FEED_REPEATED_ROWS_SQL = " UNION ALL ".join(f"({_repeats(f)})" for f in _FEED_COLUMNS)

EXCLUDED_CAMPAIGNS_SQL = _BASE + """
SELECT campaign,
       CASE WHEN contains(lower(campaign), 'rko') THEN 'rko'
            WHEN contains(lower(campaign), 'stream') THEN 'stream' ELSE 'рко' END AS term,
       count(*)::BIGINT AS rows, sum(clicks)::BIGINT AS clicks, """ + _cost("sum(cost_cents)") + """ AS cost,
       sum(goals)::BIGINT AS goals, sum(transactions)::BIGINT AS transactions, sum(revenue)::BIGINT AS revenue
FROM fact_rows
WHERE campaign IS NOT NULL
  AND (contains(lower(campaign), 'rko') OR contains(lower(campaign), 'stream') OR contains(lower(campaign), 'рко'))
GROUP BY campaign"""

UNMATCHED_OUTCOMES_SQL = _BASE + """,
spend_keys AS (
  SELECT DISTINCT date, campaign, device, source, placement, product, 1 AS hit FROM facts WHERE origin <> 'crm'
),
outcomes AS (
  SELECT f.date, f.goals, f.transactions, f.revenue, s.hit IS NULL AS unmatched
  FROM facts f LEFT JOIN spend_keys s
    ON f.date = s.date AND f.campaign = s.campaign AND f.device = s.device AND f.source = s.source
   AND f.placement = s.placement AND f.product = s.product
  WHERE f.origin = 'crm'
)
SELECT date, count(*)::BIGINT AS crm_rows,
       count(*) FILTER (WHERE unmatched)::BIGINT AS unmatched_rows,
       coalesce(sum(goals) FILTER (WHERE unmatched), 0)::BIGINT AS unmatched_goals,
       coalesce(sum(transactions) FILTER (WHERE unmatched), 0)::BIGINT AS unmatched_transactions,
       coalesce(sum(revenue) FILTER (WHERE unmatched), 0)::BIGINT AS unmatched_revenue
FROM outcomes
GROUP BY date"""


def _lags(feed: str, amount: str) -> str:
    date_text = "replace(date, ' 00:00:00', '')" if feed == "ga_spend" else "date"
    return f"""SELECT '{feed}' AS feed, (exported_at::DATE - d)::INT AS lag_days, count(*)::BIGINT AS rows,
       coalesce(sum({_nan_null(amount)}::DECIMAL(18,6)), 0)::DECIMAL(28,6) AS amount
FROM (SELECT *, try_strptime({date_text}, '%Y-%m-%d')::DATE AS d FROM {feed})
WHERE d IS NOT NULL
GROUP BY 1, 2"""


LATE_ROWS_BY_LAG_SQL = " UNION ALL ".join(
    f"({_lags(f, a)})" for f, a in (("direct_spend", "cost"), ("ga_spend", "ga_cost"), ("crm_outcomes", "transaction_revenue"))
)


def _seen_by(run_day: str) -> dict:
    """Feed subqueries holding the rows exported by the end of ``run_day``."""
    return {t: f"(SELECT * FROM {t} WHERE exported_at < (DATE '{run_day}' + INTERVAL 1 DAY))" for t in FEEDS}


DAILY_REPORT_AS_KNOWN_AT_SQL = _report(
    "date, weekday", order="date DESC",
    base=_with(_feeds_cte(src=_seen_by("2020-12-01"), as_of="DATE '2020-12-01'"), _REPORTING_CTE),
)


def _run_day_sql(run_day: str, day_report: str, period_report: str, keys, day_keys, order) -> str:
    """One run's comparison, computed from the rows it had seen."""
    import datetime as _dt

    r = _dt.date.fromisoformat(run_day)
    y = (r - _dt.timedelta(days=1)).isoformat()
    base = _with(_feeds_cte(src=_seen_by(run_day), as_of=f"DATE '{run_day}'"), _REPORTING_CTE)
    day_sql = _report(day_report[0], day_report[1].format(y=y, r=run_day), base=base)
    period_sql = _report(period_report[0], period_report[1].format(y=y, r=run_day), base=base)
    inner = _comparison(keys, day_sql, period_sql, day_keys, order)
    return f"SELECT DATE '{run_day}' AS run_day, * FROM ({inner})"


def _backfill(day_report, period_report, keys, day_keys, order) -> str:
    import datetime as _dt

    days = [(_dt.date(2021, 1, 1) + _dt.timedelta(days=i)).isoformat() for i in range(14)]
    return "\nUNION ALL\n".join(
        f"({_run_day_sql(d, day_report, period_report, keys, day_keys, order)})" for d in days
    )


PRODUCT_COMPARISON_BACKFILL_SQL = _backfill(
    ("date, product", "date = DATE '{y}'"),
    ("product", "date >= date_trunc('month', DATE '{y}')::DATE"),
    ("product",), ("date",), "product",
)

CAMPAIGN_COMPARISON_BACKFILL_SQL = _backfill(
    ("source, campaign", "date = DATE '{y}' AND NOT contains(lower(product), 'нд')"),
    ("source, campaign", "date >= (DATE '{r}' - INTERVAL 7 DAY)::DATE AND NOT contains(lower(product), 'нд')"),
    ("source", "campaign"), (), _CAMPAIGN_ORDER,
)


def _first_seen(feed: str) -> str:
    """Rows of ``feed`` that the run of the day after their date had seen."""
    text = "replace(date, ' 00:00:00', '')" if feed == "ga_spend" else "date"
    return (
        f"(SELECT * FROM {feed} WHERE exported_at < "
        f"(try_strptime({text}, '%Y-%m-%d')::DATE + INTERVAL 2 DAY))"
    )


_FIRST_CRM_KEEP = (
    "NOT contains(c.date, (SELECT min(c2.date) FROM crm_outcomes c2 "
    "WHERE c2.exported_at < (try_strptime(c.date, '%Y-%m-%d')::DATE + INTERVAL 2 DAY)))"
)

_FIRST_DAILY_SQL = _report(
    "date, weekday",
    base=_with(_feeds_cte(src={t: _first_seen(t) for t in FEEDS}, crm_keep=_FIRST_CRM_KEEP), _REPORTING_CTE),
)

LATE_OUTCOME_FORECAST_SQL = _with(_feeds_cte(src=_seen_by("2020-12-01"), as_of="DATE '2020-12-01'"), _REPORTING_CTE) + f""",
outcomes AS (
  SELECT strptime(date, '%Y-%m-%d')::DATE AS date, exported_at::DATE AS export_day, goal, transactions
  FROM crm_src
  WHERE date IS NOT NULL AND NOT contains(date, (SELECT min(date) FROM crm_src)) AND campaign_name IS NOT NULL
    AND NOT (contains(lower(campaign_name), 'rko') OR contains(lower(campaign_name), 'stream')
             OR contains(lower(campaign_name), 'рко'))
),
mature AS (
  SELECT export_day - date AS lag, goal, transactions FROM outcomes
  WHERE date >= {HISTORY_FROM} AND date < DATE '2020-12-01' - 45
),
days AS (
  SELECT date, (DATE '2020-12-01' - date)::INT AS age_days, {_cost('sum(cost_cents)')} AS cost,
         sum(goals)::BIGINT AS goals, sum(transactions)::BIGINT AS transactions
  FROM reporting
  WHERE date BETWEEN DATE '2020-12-01' - 45 AND DATE '2020-12-01' - 1
  GROUP BY date
),
shares AS (
  SELECT *, (SELECT sum(goal) FILTER (WHERE lag <= age_days) / nullif(sum(goal), 0) FROM mature)::DOUBLE AS goals_share,
         (SELECT sum(transactions) FILTER (WHERE lag <= age_days) / nullif(sum(transactions), 0) FROM mature)::DOUBLE
           AS transactions_share
  FROM days
),
finals AS (
  SELECT *, goals / nullif(goals_share, 0) AS goals_final, transactions / nullif(transactions_share, 0) AS transactions_final
  FROM shares
)
SELECT *, cost::DOUBLE / nullif(goals_final, 0) AS cpo_final, cost::DOUBLE / nullif(transactions_final, 0) AS cps_final
FROM finals"""

LATE_REVISION_IMPACT_SQL = f"""SELECT f.date,
       coalesce(s.cost, 0)::DECIMAL(20,2) AS cost_first, f.cost AS cost_final,
       coalesce(s.goals, 0)::BIGINT AS goals_first, f.goals AS goals_final,
       coalesce(s.transactions, 0)::BIGINT AS transactions_first, f.transactions AS transactions_final,
       coalesce(s.revenue, 0)::BIGINT AS revenue_first, f.revenue AS revenue_final
FROM ({DAILY_REPORT_SQL}) f LEFT JOIN ({_FIRST_DAILY_SQL}) s ON f.date = s.date
WHERE f.date <= DATE '2021-01-12'
ORDER BY f.date"""


EXPECTED_SQL: dict[str, str] = {
    "load_direct_feed": LOAD_DIRECT_FEED_SQL,
    "load_ga_feed": LOAD_GA_FEED_SQL,
    "load_crm_feed": LOAD_CRM_FEED_SQL,
    "fact_table": FACT_TABLE_SQL,
    "fact_table_corrected": FACT_TABLE_CORRECTED_SQL,
    "reporting_facts": REPORTING_FACTS_SQL,
    "campaign_tokens": CAMPAIGN_TOKENS_SQL,
    "calendar_parts": CALENDAR_PARTS_SQL,
    "daily_report": DAILY_REPORT_SQL,
    "daily_yandex_report": DAILY_YANDEX_REPORT_SQL,
    "daily_google_report": DAILY_GOOGLE_REPORT_SQL,
    "source_mtd_report": SOURCE_MTD_REPORT_SQL,
    "product_day_report": PRODUCT_DAY_REPORT_SQL,
    "product_mtd_report": PRODUCT_MTD_REPORT_SQL,
    "product_comparison": PRODUCT_COMPARISON_SQL,
    "unclassified_report": UNCLASSIFIED_REPORT_SQL,
    "unclassified_report_corrected": UNCLASSIFIED_REPORT_CORRECTED_SQL,
    "weekly_report": WEEKLY_REPORT_SQL,
    "weekly_report_iso_year": WEEKLY_REPORT_ISO_YEAR_SQL,
    "monthly_report": MONTHLY_REPORT_SQL,
    "monthly_cube": MONTHLY_CUBE_SQL,
    "cpo_change_drivers": CPO_CHANGE_DRIVERS_SQL,
    "spend_alerts": SPEND_ALERTS_SQL,
    "campaign_day_report": CAMPAIGN_DAY_REPORT_SQL,
    "campaign_week_report": CAMPAIGN_WEEK_REPORT_SQL,
    "campaign_comparison": CAMPAIGN_COMPARISON_SQL,
    "campaign_comparison_corrected": CAMPAIGN_COMPARISON_CORRECTED_SQL,
    "detail_report": DETAIL_REPORT_SQL,
    "geo_type_report": GEO_TYPE_REPORT_SQL,
    "report_totals_check": REPORT_TOTALS_CHECK_SQL,
    "validate_feeds": VALIDATE_FEEDS_SQL,
    "feed_repeated_rows": FEED_REPEATED_ROWS_SQL,
    "excluded_campaigns": EXCLUDED_CAMPAIGNS_SQL,
    "unmatched_outcomes": UNMATCHED_OUTCOMES_SQL,
    "late_rows_by_lag": LATE_ROWS_BY_LAG_SQL,
    "daily_report_as_known_at": DAILY_REPORT_AS_KNOWN_AT_SQL,
    "product_comparison_backfill": PRODUCT_COMPARISON_BACKFILL_SQL,
    "campaign_comparison_backfill": CAMPAIGN_COMPARISON_BACKFILL_SQL,
    "late_outcome_forecast": LATE_OUTCOME_FORECAST_SQL,
    "late_revision_impact": LATE_REVISION_IMPACT_SQL,
}
