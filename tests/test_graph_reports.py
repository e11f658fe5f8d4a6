import random
from leadlake.plans.identity import identity_clusters
from leadlake.plans.traffic import sessions_rollup


def _components(edges, users):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u in users:
        find(("u", u))
    for u, c in edges:
        parent[find(("u", u))] = find(("c", c))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        us = sorted(n[1] for n in members if n[0] == "u")
        cs = [n for n in members if n[0] == "c"]
        for u in us:
            out[u] = (us[0], len(us), len(cs))
    return out


def test_identity_clusters_match_union_find(spark):
    rng = random.Random(7)
    users = [f"u{i:03d}" for i in range(60)]
    rows = [(rng.choice(users), f"c{rng.randrange(45):03d}") for _ in range(70)]
    rows += [("u999", "")]                          # a user with no lead
    rows += [(f"chain{i}", f"k{i}") for i in range(12)] + [(f"chain{i + 1}", f"k{i}") for i in range(11)]  # a long path
    df = spark.createDataFrame(rows, "analytics_user_id string, crm_id string")
    got = {r["analytics_user_id"]: (r["cluster_id"], r["users"], r["leads"]) for r in identity_clusters(df).collect()}
    want = _components([(u, c) for u, c in rows if c != ""], {u for u, _ in rows})
    assert got == want


def test_rollup_levels(spark):
    df = spark.createDataFrame(
        [("ga4", "a", "x", 1), ("ga4", "a", None, 2), ("adobe", None, "y", None)],
        "source_system string, account_id string, source_medium string, sessions bigint",
    )
    got = {(r["level"], r["source_system"], r["account_id"], r["source_medium"]): (r["rows"], r["sessions"]) for r in sessions_rollup(df).collect()}
    assert got[(0, None, None, None)] == (3, 3)
    assert got[(3, "ga4", "a", None)] == (1, 2) and got[(2, "ga4", "a", None)] == (2, 3)
    assert got[(3, "adobe", None, "y")] == (1, 0) and got[(1, "adobe", None, None)] == (1, 0)
