"""Readers of raw export files in their delivery layouts."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadlake.operators.normalize import normalize_adobe, normalize_ga4
from leadlake.sources.adobe import adobe_paths, read_adobe_files
from leadlake.sources.crm import read_crm_csv
from leadlake.sources.ga4 import ga4_paths, parse_ga4_lines, read_ga4_files
from leadlake.sources.rules import load_rule_set, read_rules_json


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_ga4_files_keep_payload_date_and_account_text(spark, scratch):
    # Made-up export lines; the folder date differs from the payload date.
    lines = [
        {"property_id": "1", "property_name": "A", "date": "2026-04-10", "custom_dimension_user_id": "u1"},
        {"property_id": "1", "property_name": "A", "date": "2026-04-12"},
    ]
    _write(f"{scratch}/ga4/sessions/account_id=007-media/date=2026-04-13/a.json", "\n".join(json.dumps(x) for x in lines) + "\n")
    _write(f"{scratch}/ga4/sessions/account_id=other/date=2026-04-13/a.json", json.dumps(lines[0]) + "\n")
    _write(f"{scratch}/ga4/sessions/account_id=007-media/date=2026-04-14/a.json", json.dumps(lines[0]) + "\n")
    raw = read_ga4_files(spark, ga4_paths(scratch, ["007-media"], "2026-04-13"))
    rows = normalize_ga4(parse_ga4_lines(raw), keep=("account_id",)).orderBy("date").collect()
    assert [r["date"] for r in rows] == ["2026-04-10", "2026-04-12"]
    assert {r["src_account_id"] for r in rows} == {"007-media"}
    assert {str(r["processing_date"]) for r in rows} == {"2026-04-13"}


def test_blank_ga4_line_fails(spark, scratch):
    _write(f"{scratch}/ga4/sessions/account_id=a/date=2026-04-13/a.json", '{"property_id": "1", "property_name": "A"}\n\n{"property_id": "1", "property_name": "A"}\n')
    with pytest.raises(Exception):
        parse_ga4_lines(read_ga4_files(spark, ga4_paths(scratch, ["a"], "2026-04-13"))).count()


def test_adobe_files(spark, scratch):
    folder = f"{scratch}/adobe/sessions/account_id=007-media/date=2026-04-13"
    os.makedirs(folder)
    table = pa.table({"report_suite_id": ["s"], "account_name": ["S"], "date": ["Apr 7, 2026"], "custom_user_id": pa.array([None], pa.string()),
                      "marketing_channel": ["Email"], "campaign": pa.array([None], pa.string()), "visits": pa.array([2], pa.int64())})
    pq.write_table(table, f"{folder}/a.parquet")
    row = normalize_adobe(read_adobe_files(spark, adobe_paths(scratch, ["007-media"], "2026-04-13")), keep=("account_id", "row_no")).first()
    assert row["date"] == "2026-04-07" and row["analytics_user_id"] == "" and row["src_account_id"] == "007-media"
    assert row["src_row_no"] == 0 and row["sessions"] == 2


def test_crm_csv_fields(spark, scratch):
    # Made-up CRM delivery: quoted commas and quotes, empty fields, a short line, a blank line, an extra field.
    text = (
        "analytics_user_id,crm_id,status,date,lead_score,last_interaction_days,product_interest\n"
        'u1,c1,lead,2026-01-01,"",3,\n'
        ' u2 ,"c,2",x\n'
        "\n"
        'u3,c3,"say ""hi""",d,5,6,p,extra\n'
    )
    _write(f"{scratch}/crm/data.csv", text)
    rows = read_crm_csv(spark, f"{scratch}/crm/data.csv", "2026-04-13").orderBy("line_no").collect()
    assert [tuple(r)[2:] for r in rows] == [
        ("u1", "c1", "lead", "2026-01-01", "", "3", ""),
        (" u2 ", "c,2", "x", None, None, None, None),
        ("u3", "c3", 'say "hi"', "d", "5", "6", "p"),
    ]
    assert rows[0]["snapshot_date"] == "2026-04-13"


def test_rules_json_document(spark, scratch):
    doc = {"converted_statuses": ["converted"], "qualified_statuses": ["demo_requested"], "qualified_lead_score_threshold": 70, "nurturing_statuses": []}
    _write(f"{scratch}/rules.json", json.dumps(doc, indent=2))
    rules = load_rule_set(read_rules_json(spark, f"{scratch}/rules.json"), "default")
    assert rules.qualified_lead_score_threshold == 70 and rules.nurturing_statuses == ()
