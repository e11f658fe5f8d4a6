from leadlake.plans.id_repair import lead_id_typos


def one_error_apart(a, b):
    """Try every single edit."""
    letters = set(b)
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))}
    edits |= {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    edits |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and b in edits


def test_all_ids_one_typing_error_apart(spark):
    known = ["u12", "u21", "U12", "u12 ", "é1", "1é", "aab", "aba", "abab", "x", "", None, "日本語", "u12", "ab-cd", "abcd"]
    leads = ["u12", "u1", "u112", "e1", "é1x", "baa", "aabb", "y", "xy", "日語本", "", "acbd", "u1 2", "x", "far away", "ab-dc"]
    analytics = spark.createDataFrame([(k,) for k in known], "analytics_user_id string")
    rows = spark.createDataFrame([(f"c{i}", x) for i, x in enumerate(leads)] + [("again", "u1")], "crm_id string, analytics_user_id string")
    found = lead_id_typos(rows, analytics).collect()
    ids = {k for k in known if k}
    want = {(lead, k) for lead in leads if lead not in ids for k in ids if one_error_apart(lead, k)}
    assert {(r.analytics_user_id, r.known_id) for r in found} == want
    assert len(found) == len(want) + sum(lead == "u1" for lead, _ in want)
    for r in found:
        assert r.known_rows == known.count(r.known_id)
        assert r.candidates == sum(lead == r.analytics_user_id for lead, _ in want)
    assert lead_id_typos(rows.limit(0), analytics).count() == 0
