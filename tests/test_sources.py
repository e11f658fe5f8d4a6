import json

import pytest

from leadlake.sources.ga4 import parse_ga4_lines
from tests.helpers import ga4_rows
from leadlake.operators.normalize import normalize_ga4


def test_absent_keys_versus_nulls(spark):
    # Made-up export lines.
    lines = [
        json.dumps({"property_id": "1", "property_name": "A", "date": None, "sessions": None, "source_medium": None}),
        json.dumps({"property_id": "1", "property_name": "A"}),
        json.dumps({"sessions": 2, "property_name": "A", "property_id": None, "date": "2026-04-13", "x": 1}),
    ]
    scanned = parse_ga4_lines(ga4_rows(spark, lines)).orderBy("line_no").collect()
    assert scanned[0]["absent_keys"] == ["custom_dimension_user_id", "campaign_name"]
    assert scanned[1]["absent_keys"] == ["date", "custom_dimension_user_id", "source_medium", "campaign_name", "sessions"]
    assert scanned[2]["absent_keys"] == ["custom_dimension_user_id", "source_medium", "campaign_name"]
    norm = normalize_ga4(parse_ga4_lines(ga4_rows(spark, lines))).collect()
    by_first = sorted(norm, key=lambda r: (r["sessions"] is None, r["sessions"] or 0))
    null_row = [r for r in norm if r["sessions"] is None][0]
    assert null_row["date"] is None and null_row["source_medium"] is None
    absent_row = [r for r in norm if r["sessions"] == 0][0]
    assert absent_row["date"] == "" and absent_row["source_medium"] == "" and absent_row["analytics_user_id"] == ""
    assert len(by_first) == 3


@pytest.mark.parametrize(
    "bad",
    [
        "not json",
        "",
        '{"property_name": "A"}',
        '{"property_id": "1"}',
        '{"property_id": "1", "property_name": "A", "sessions": "3"}',
        '[{"property_id": "1", "property_name": "A"}]',
    ],
)
def test_malformed_line_fails_the_job(spark, bad):
    good = json.dumps({"property_id": "1", "property_name": "A"})
    with pytest.raises(Exception):
        parse_ga4_lines(ga4_rows(spark, [good, bad])).count()
