import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadlake.plans.audience import audience_reach, read_audience_summaries, store_audience_summaries
from leadlake.plans.daily import dead_letters_between
from leadlake.sinks.dead_letter import read_dead_letters, write_dead_letters
from leadlake.sinks.partitions import replace_partition
from tests.helpers import crm_rows


def _stored(spark, root):
    return sorted(map(tuple, spark.read.schema("n long, day string").parquet(root).collect()))


def test_a_failed_write_keeps_the_old_partition(spark, scratch):
    root = f"{scratch}/table"
    for day in ("2026-04-01", "2026-04-02"):
        replace_partition(spark.range(3).toDF("n"), root, "day", day, "parquet")
    before = _stored(spark, root)
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("long").alias("n"))
    with pytest.raises(Exception, match="lost"):
        replace_partition(broken, root, "day", "2026-04-01", "parquet")
    assert _stored(spark, root) == before
    replace_partition(spark.range(7, 8).toDF("n"), root, "day", "2026-04-01", "parquet")
    replace_partition(spark.range(0).toDF("n"), root, "day", "2026-04-02", "parquet")
    assert _stored(spark, root) == [(7, "2026-04-01")]


def test_dates_without_exports_have_dead_letters(spark, scratch):
    crm = crm_rows(spark, [(1, "", "c1", "new", "", "1", "", ""), (2, "u", "c2", "new", "", "x", "", "")], "2026-04-06")
    crm = crm.unionByName(crm_rows(spark, [(1, "", "c3", "new", "", "1", "", "")], "2026-04-08"))
    found = dead_letters_between(crm, "2026-04-05", "2026-04-09")
    counts = {r.date: r["count"] for r in found.groupBy("date").count().collect()}
    assert counts == {"2026-04-06": 2, "2026-04-07": 2, "2026-04-08": 1, "2026-04-09": 1}
    write_dead_letters(found.where("date = '2026-04-07'"), scratch + "/dead", "2026-04-07")
    assert {r.date for r in read_dead_letters(spark, scratch + "/dead").collect()} == {"2026-04-07"}


def test_stored_audiences_answer_any_span(spark, scratch):
    first, second = dt.date(2026, 4, 1), dt.date(2026, 4, 3)
    schema = "processing_date date, campaign_name string, analytics_user_id string"
    rows = [(first, "a", "u1"), (first, "a", "u2"), (first, "b", "u1"), (second, "a", "u2"), (second, "a", "u3"), (second, None, "u9"), (second, "", "u9"), (second, "a", "")]
    root = f"{scratch}/summaries"
    store_audience_summaries(spark.createDataFrame(rows, schema), root)
    spans = spark.createDataFrame([(first, second), (first, first), (dt.date(2026, 4, 2), dt.date(2026, 4, 2))], "from_date date, to_date date")

    def reach():
        return {(r.to_date, r.campaign_name): round(r.reach) for r in audience_reach(read_audience_summaries(spark, root), spans).collect()}

    assert reach() == {(second, "a"): 3, (second, "b"): 1, (second, None): 3, (first, "a"): 2, (first, "b"): 1, (first, None): 2}
    # Storing one date again changes no other date.
    store_audience_summaries(spark.createDataFrame([(second, "c", "u4")], schema), root)
    assert reach() == {(second, "a"): 2, (second, "b"): 1, (second, "c"): 1, (second, None): 3, (first, "a"): 2, (first, "b"): 1, (first, None): 2}
