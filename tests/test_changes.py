import datetime as dt
import re

import pytest

from feeds import crm_row, direct_row, ga_row, make_feeds, write_feeds
from frames import normalized
from kopek.operators.facts import FACT_KEYS
from kopek.operators.aggregate import REPORT_MEASURES
from kopek.operators.snapshots import exported_by
from kopek.plans import reports as R
from kopek.plans.context import RunParams
from kopek.plans.jobs import reporting_facts_of
from kopek.sources.tables import read_feeds
from kopek.streaming import changes

FIRST, LAST = dt.date(2021, 1, 1), dt.date(2021, 1, 4)


def exported(day, **row):
    return row | {"exported_at": dt.datetime(2021, 1, day, 5)}


@pytest.fixture()
def folder(spark, scratch):
    # Made-up exports: late rows, a row from the future, an earlier first day of outcomes, a day without exports.
    direct = [
        exported(1, **direct_row(date="2020-12-31")), exported(1, **direct_row(date="2021-01-02", device="TABLET")),
        exported(2, **direct_row(date="2021-01-01")), exported(2, **direct_row(date="2020-12-31", cost=2.5)),
        exported(2, **direct_row(date="2021-01-01", clicks=None, campaign_name="C2")), exported(4, **direct_row(date="2021-01-03")),
    ]
    ga = [exported(2, **ga_row(date="2021-01-01 00:00:00")), exported(4, **ga_row(date="2020-12-31", ga_clicks=0, ga_cost=0.0))]
    crm = [
        exported(1, **crm_row(date="2020-12-20", goal=5)), exported(1, **crm_row(date="2020-12-31", goal=1)),
        exported(2, **crm_row(date="2020-12-31", goal=2)), exported(4, **crm_row(date="2020-12-10", goal=9)),
        exported(4, **crm_row(date=None, goal=9)),
    ]
    return write_feeds(make_feeds(spark, direct, ga, crm, crm_first=False), f"{scratch}/feeds")


def seen_report(spark, folder, day):
    feeds = read_feeds(spark, folder).map(lambda _name, df: exported_by(df, day))
    rows = R.detail(reporting_facts_of(feeds, RunParams(day))).frame.select(*FACT_KEYS, *REPORT_MEASURES).collect()
    return {tuple(r)[:6]: tuple(r)[6:] for r in rows}


def expected_changes(spark, folder, first, last):
    out, before = [], seen_report(spark, folder, first)
    for n in range(1, (last - first).days + 1):
        day = first + dt.timedelta(days=n)
        after = seen_report(spark, folder, day)
        for key in before.keys() | after.keys():
            if before.get(key) != after.get(key):
                kind = "insert" if key not in before else "delete" if key not in after else "update"
                out.append((day, kind, *key, *after.get(key, (None,) * 5)))
        before = after
    return out


def report_of(published):
    return {tuple(r)[:6]: tuple(r)[6:] for r in published.report().select(*FACT_KEYS, *REPORT_MEASURES).collect()}


def test_changes_lead_from_run_to_run_also_after_a_stop(spark, folder, scratch, monkeypatch):
    expected = expected_changes(spark, folder, FIRST, LAST)
    assert {c[1] for c in expected} == {"insert", "delete", "update"}

    # The run of January 2 stops after its changes are written, before the copy follows.
    def stop(*_args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(changes, "replace_days", stop)
        changes.publish_changes(spark, folder, f"{scratch}/out", FIRST, LAST)
    for last in (FIRST + dt.timedelta(days=1), LAST, LAST):
        published = changes.publish_changes(spark, folder, f"{scratch}/out", FIRST, last)
        assert report_of(published) == seen_report(spark, folder, last)
    assert normalized(published.changes().collect()) == normalized(expected)


def test_changes_of_the_stored_feeds(spark, small):
    last = dt.date(2021, 1, 3)
    got = changes.detail_report_changes(spark, small, as_of=last).collect()
    assert normalized(got) == normalized(expected_changes(spark, small, FIRST, last))


def test_a_run_reads_only_the_history_that_it_can_change(spark, folder, scratch):
    rebuilt = changes.PublishedReport(spark, f"{scratch}/out", FIRST).rebuilt(read_feeds(spark, folder), LAST, {LAST})
    assert re.search(r"date#\d+ >= 2021-01-04", rebuilt._jdf.queryExecution().optimizedPlan().toString())
