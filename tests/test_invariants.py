"""Row conservation and independence from the shuffle partition count."""

from pyspark.sql import functions as F

from leadlake import jobs
from leadlake.plans.daily import plan_daily
from leadlake.sources.tables import Inputs


def test_crm_rows_are_conserved(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    flags = jobs.crm_audit(spark, folder)
    totals = flags.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejects"),
        F.count_if("is_duplicate").alias("duplicates"),
        F.count_if("is_extra_lead").alias("extra"),
        F.count_if("is_lead").alias("leads"),
    ).first()
    assert totals["rows"] == Inputs.from_folder(spark, folder).crm_snapshots.count()
    assert totals["rows"] == totals["rejects"] + totals["duplicates"] + totals["extra"] + totals["leads"]
    assert totals["leads"] == jobs.crm_one_lead_per_user(spark, folder).count()
    assert totals["rejects"] + totals["duplicates"] == jobs.crm_dead_letters_all(spark, folder).count()


def test_output_rows_are_analytics_plus_leads(spark, data_dir):
    i = Inputs.from_folder(spark, f"{data_dir}/sf0.01")
    plan = plan_daily(i, [jobs.DEFAULT_RUN_DATE])
    by_source = dict(plan.records().groupBy("source_system").count().collect())
    assert by_source["ga4"] + by_source["adobe"] == plan.analytics.count()
    assert by_source["crm"] == plan.leads.count()


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(
                (
                    sorted(map(tuple, jobs.stamped_records_for_day(spark, folder).collect()), key=repr),
                    sorted(map(tuple, jobs.crm_audit(spark, folder).collect()), key=repr),
                    sorted(map(tuple, jobs.first_touch_all_dates(spark, folder).collect()), key=repr),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_backfill_equals_single_date_runs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = jobs.backfill_lead_history(spark, folder)
    assert table.select("processing_date").distinct().count() == 56
    for day in ("2026-03-05", jobs.DEFAULT_RUN_DATE):
        stored = sorted(map(tuple, table.where(F.col("processing_date") == day).collect()), key=repr)
        single = sorted(map(tuple, jobs.stamped_records_for_day(spark, folder, day).collect()), key=repr)
        assert stored == single
