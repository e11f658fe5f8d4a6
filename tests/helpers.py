
from leadlake.schemas import CRM_SNAPSHOTS_SCHEMA, GA4_LINES_SCHEMA, ADOBE_SESSIONS_SCHEMA, TRACKED_ACCOUNTS_SCHEMA, RULES_SCHEMA, CAMPAIGN_SPEND_SCHEMA
from leadlake.sources.tables import Inputs


def crm_rows(spark, rows, snapshot="2026-04-13"):
    """rows: (line_no, user, crm_id, status, date, score, days, interest)."""
    return spark.createDataFrame([(snapshot, *r) for r in rows], CRM_SNAPSHOTS_SCHEMA)


def ga4_rows(spark, lines, dt="2026-04-13", account="acme", report="sessions"):
    return spark.createDataFrame(
        [(account, report, dt, "f.json", n + 1, line) for n, line in enumerate(lines)], GA4_LINES_SCHEMA
    )


def adobe_rows(spark, rows, dt="2026-04-13", account="acme"):
    """rows: (report_suite_id, account_name, date, user, channel, campaign, visits)."""
    return spark.createDataFrame(
        [(account, "sessions", dt, "f.parquet", n + 1, *r) for n, r in enumerate(rows)], ADOBE_SESSIONS_SCHEMA
    )


def default_rules(spark):
    import datetime

    ts = datetime.datetime(2026, 2, 2, 9, 0)
    return spark.createDataFrame(
        [
            ("default", ["converted", "purchased", "subscribed"], ["demo_requested", "cart_abandoned", "form_completed"], 70, ["email_opened", "page_visited", "retargeted"], ts),
            ("strict", ["converted", "purchased", "subscribed"], ["demo_requested", "cart_abandoned", "form_completed"], 80, ["email_opened", "page_visited", "retargeted"], ts),
            ("overlapping", ["converted", "demo_requested"], ["demo_requested", "email_opened"], 50, ["email_opened", "lead"], ts),
            ("draft", ["converted"], None, None, [], ts),
        ],
        RULES_SCHEMA,
    )


def inputs(spark, ga4=None, adobe=None, crm=None, accounts=None):
    import datetime

    accounts = accounts or [("acme", "Acme", ["111"], "acme.prod", True, datetime.date(2025, 1, 1))]
    return Inputs(
        ga4_lines=ga4 if ga4 is not None else spark.createDataFrame([], GA4_LINES_SCHEMA),
        adobe_sessions=adobe if adobe is not None else spark.createDataFrame([], ADOBE_SESSIONS_SCHEMA),
        crm_snapshots=crm if crm is not None else spark.createDataFrame([], CRM_SNAPSHOTS_SCHEMA),
        lead_rules=default_rules(spark),
        tracked_accounts=spark.createDataFrame(accounts, TRACKED_ACCOUNTS_SCHEMA),
        campaign_spend=spark.createDataFrame([], CAMPAIGN_SPEND_SCHEMA),
    )


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
