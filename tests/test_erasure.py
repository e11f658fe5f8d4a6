import datetime
import json

import pytest

from leadlake.plans import erasure
from leadlake.schemas import UNIFIED_SCHEMA
from leadlake.sinks.dead_letter import read_dead_letters, write_dead_letter_dates
from leadlake.sinks.leads_table import read_leads_table, write_leads_partitions


def _store(spark, root):
    """Leads of three days and dead letters of two; the ids are made up."""
    blank = {f.name: None for f in UNIFIED_SCHEMA.fields}
    leads = [("Ann", 1), ("ann ", 1), ("bob", 1), ("", 1), ("", 1), (None, 1), ("bob", 2), ("ANN", 3)]
    rows = [
        tuple({**blank, "analytics_user_id": u, "processing_date": datetime.date(2026, 4, d)}.values()) for u, d in leads
    ]
    write_leads_partitions(spark.createDataFrame(rows, UNIFIED_SCHEMA), f"{root}/leads")
    letters = [(" ann", "2026-04-01"), ("bob", "2026-04-01"), (None, "2026-04-01"), ("bob", "2026-04-02")]
    letters = [("r", "crm", json.dumps({"analytics_user_id": u}), "t", d) for u, d in letters]
    columns = "reason string, source_system string, raw_record string, error_timestamp string, date string"
    write_dead_letter_dates(spark.createDataFrame(letters, columns), f"{root}/dead")


def _erase(spark, root, ids):
    users = spark.createDataFrame([(i,) for i in ids], "analytics_user_id string")
    return erasure.erase_users(spark, users, f"{root}/leads", f"{root}/dead", f"{root}/work")


def _left(spark, root):
    leads = [(r["processing_date"].day, r["analytics_user_id"]) for r in read_leads_table(spark, f"{root}/leads").collect()]
    dead = [(r["date"], json.loads(r["raw_record"])["analytics_user_id"]) for r in read_dead_letters(spark, f"{root}/dead").collect()]
    return sorted(leads, key=str), sorted(dead, key=str)


WITHOUT_ANN = (
    [(1, ""), (1, ""), (1, "bob"), (1, None), (2, "bob")],
    [("2026-04-01", "bob"), ("2026-04-01", None), ("2026-04-02", "bob")],
)


def test_listed_people_go_from_every_date_and_others_stay(spark, scratch):
    _store(spark, scratch)
    changed = _erase(spark, scratch, [" aNN\t", None, "", " "])
    assert changed == {"leads": ["2026-04-01", "2026-04-03"], "dead_letters": ["2026-04-01"]}
    assert _left(spark, scratch) == WITHOUT_ANN
    assert _erase(spark, scratch, ["ann"]) == {"leads": [], "dead_letters": []}
    assert spark.read.parquet(f"{scratch}/work/leads/kept").count() == 0


def test_nobody_listed_changes_nothing(spark, scratch):
    _store(spark, scratch)
    before = _left(spark, scratch)
    assert _erase(spark, scratch, []) == {"leads": [], "dead_letters": []}
    assert _left(spark, scratch) == before


def test_rerun_after_a_stop_while_dates_are_replaced(spark, scratch, monkeypatch):
    _store(spark, scratch)

    def stop(kept, root):
        # The date's old rows are gone and the new ones not yet written.
        erasure.write_leads_partition(kept.limit(0), root, "2026-04-01")
        raise RuntimeError("stopped")

    table = erasure.LEADS
    with monkeypatch.context() as patch:
        patch.setattr(erasure, "LEADS", erasure.StoredTable(table.date, table.user, table.read, stop, table.write_date))
        with pytest.raises(RuntimeError):
            _erase(spark, scratch, ["ann"])
    assert (1, "bob") not in _left(spark, scratch)[0]
    _erase(spark, scratch, ["ann"])
    assert _left(spark, scratch) == WITHOUT_ANN
