"""Physical-plan checks: no Python evaluation, no single-partition exchange,
no nested-loop or cartesian join, filters pushed into the Parquet scans."""

import contextlib
import io

import pytest

from leadlake import jobs


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        jobs.stamped_records_for_day,
        jobs.crm_one_lead_per_user,
        jobs.crm_audit,
        jobs.first_touch_all_dates,
        jobs.sessions_by_channel_daily,
        jobs.crm_dead_letters_all,
        jobs.enriched_leads_for_day,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_and_no_single_partition(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("job", [jobs.run_counters, jobs.match_rate_alert], ids=lambda f: f.__name__)
def test_run_totals_need_no_join(spark, data_dir, job):
    # Global aggregates end in one partition that receives one partial row per task.
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "EvalPython" not in plan


def test_single_day_filters_reach_the_scans(spark, data_dir):
    plan = _plan(jobs.stamped_records_for_day(spark, f"{data_dir}/sf0.01"))
    assert "EqualTo(dt,2026-04-13)" in plan and "EqualTo(report,sessions)" in plan
    assert "EqualTo(snapshot_date,2026-04-13)" in plan
    assert "EqualTo(listed,true)" in plan


def test_history_skips_later_exports(spark, data_dir):
    plan = _plan(jobs.enriched_leads_history(spark, f"{data_dir}/sf0.01"))
    assert plan.count("LessThanOrEqual(dt,2026-04-13)") == 2


@pytest.mark.parametrize(("job", "parses"), [(jobs.match_gap_causes, 0), (jobs.top_campaigns_by_share, 1)])
def test_reports_parse_exports_once(spark, data_dir, job, parses):
    """GA4 lines are parsed inside a Generate step; stored rows need none."""
    found = job(spark, f"{data_dir}/sf0.01")
    found.collect()
    executed = [part.split("== Initial Plan ==")[0] for part in _plan(found).split("== Final Plan ==")[1:]]
    assert executed and sum(tree.count("Generate (") for tree in executed) == parses
