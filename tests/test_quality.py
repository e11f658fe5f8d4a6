import json


from leadlake.operators import quality
from tests.helpers import crm_rows, rows_of

# Made-up CRM lines: (line_no, user, crm_id, status, date, score, days, interest).
LINES = [
    (1, " u1 ", "c1", "lead", "2026-01-01", "50", "3", "pro"),
    (2, "u2", "c2", "demo_requested", "2026-01-02", "abc", "3", ""),     # invalid score
    (3, "   ", "c3", "lead", "2026-01-03", "abc", "3", ""),              # both faults: id first
    (4, "u2", "c2", "lead", "2026-01-04", "80", "3", None),              # valid after an invalid c2
    (5, "u5", "c1", "converted", "2026-01-05", "90", "3", "basic"),      # duplicate of c1
    (6, "u6", "c1", "lead", "2026-01-06", "", "3", ""),                  # second duplicate of c1
    (7, "\tu1", "c7", "lead", "2026-01-07", "10", "3", ""),              # second lead of user u1
    (8, "u8", None, "lead", None, None, None, None),                     # short line
    (9, "u9", "", "lead", "", "1", "", ""),                              # empty crm_id joins the '' group
    (10, " ", "c10", "lead", "", "1", "", ""),                      # no-break space only: missing id
]


def test_validation_reasons(spark):
    v = quality.validate_crm(crm_rows(spark, LINES))
    reasons = dict(rows_of(v, "line_no", "reason"))
    assert reasons[2] == "invalid_lead_score"
    assert reasons[3] == "missing_analytics_user_id"
    assert reasons[10] == "missing_analytics_user_id"
    assert all(reasons[n] is None for n in (1, 4, 5, 6, 7, 8, 9))


def test_dedup_keeps_first_valid_row(spark):
    clean = quality.normalize_crm(quality.validate_crm(crm_rows(spark, LINES)))
    kept = rows_of(quality.dedup_crm(clean), "crm_id", "line_no")
    assert kept == [("", 8), ("c1", 1), ("c2", 4), ("c7", 7)]
    dups = rows_of(quality.crm_duplicates(clean), "crm_id", "line_no")
    assert dups == [("", 9), ("c1", 5), ("c1", 6)]


def test_one_lead_per_user_uses_stripped_id(spark):
    clean = quality.normalize_crm(quality.validate_crm(crm_rows(spark, LINES)))
    leads = rows_of(quality.one_lead_per_user(quality.dedup_crm(clean)), "analytics_user_id", "crm_id")
    assert leads == [("u1", "c1"), ("u2", "c2"), ("u8", "")]


def test_normalized_fields(spark):
    clean = {r["line_no"]: r for r in quality.normalize_crm(quality.validate_crm(crm_rows(spark, LINES))).collect()}
    assert clean[1]["analytics_user_id"] == "u1" and clean[1]["lead_score"] == 50
    assert clean[6]["lead_score"] == 0 and clean[6]["product_interest"] is None
    assert clean[8]["crm_id"] == "" and clean[8]["date"] == "" and clean[8]["lead_score"] == 0


def test_dead_letter_payloads(spark):
    dl = {r["line_no"]: r for r in quality.crm_dead_letters(crm_rows(spark, LINES)).collect()}
    assert set(dl) == {2, 3, 5, 6, 9, 10}
    raw = json.loads(dl[3]["raw_record"])
    assert raw == {"analytics_user_id": "   ", "crm_id": "c3", "status": "lead", "date": "2026-01-03",
                   "lead_score": "abc", "last_interaction_days": "3", "product_interest": ""}
    dup = json.loads(dl[6]["raw_record"])
    assert dup == {"analytics_user_id": "u6", "crm_id": "c1", "status": "lead", "date": "2026-01-06",
                   "lead_score": 0, "product_interest": None}
    assert dl[5]["reason"] == "duplicate_crm_id" and dl[5]["source_system"] == "crm"
    assert dl[5]["error_timestamp"].endswith("+00:00")
    assert len({r["error_timestamp"] for r in dl.values()}) == 1


def test_audit_flags_partition_every_line(spark):
    flags = quality.audit_flags(crm_rows(spark, LINES)).collect()
    assert len(flags) == len(LINES)
    for r in flags:
        assert [r["reason"] is not None, r["is_duplicate"], r["is_extra_lead"], r["is_lead"]].count(True) == 1
    by_line = {r["line_no"]: r for r in flags}
    assert by_line[7]["is_extra_lead"] and by_line[5]["is_duplicate"] and by_line[4]["is_lead"]


def test_snapshots_are_independent(spark):
    a = crm_rows(spark, [(1, "u1", "c1", "lead", "", "1", "", "")], "2026-03-09")
    b = crm_rows(spark, [(1, "u1", "c1", "lead", "", "2", "", "")], "2026-03-16")
    leads = quality.prepare_leads(a.unionByName(b))
    assert rows_of(leads, "snapshot_date", "lead_score") == [("2026-03-09", 1), ("2026-03-16", 2)]
    assert quality.crm_dead_letters(a.unionByName(b)).count() == 0
