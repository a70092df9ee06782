import re

import pytest
from strata.plans import identity


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, email, phone in rows:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        keys = []
        if email is not None and email.strip(" ").lower() != "":
            keys.append("e:" + email.strip(" ").lower())
        digits = re.sub(r"[^0-9]", "", phone or "")
        if len(digits) >= 7:
            keys.append("p:" + digits)
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_identity_clusters_match_union_find(spark, scale, request):
    folder = request.getfixturevalue(scale)
    customers = spark.read.parquet(f"{folder}/shop_customers.parquet")
    got = {r.customerID: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(customers).collect()}
    want = _brute_force_clusters(customers.select("customerID", "email_address", "phone_number").collect())
    assert got == want
    if scale == "odd":
        assert any(size > 1 for _, size in got.values())


def test_identity_links_are_transitive(spark):
    # Made-up contact details for the test: 1-2 share an e-mail (case and
    # blanks differ), 2-3 share a phone (formatting differs), 4 has a phone
    # too short to use and 5 has no contact at all.
    rows = [
        (1, " Ann@Example.com", "555-0100"),
        (2, "ann@example.com ", "+1 (555) 123-4567"),
        (3, None, "15551234567"),
        (4, "", "12-34"),
        (4, "other@example.com", None),
        (5, None, None),
        (None, "ann@example.com", None),
    ]
    df = spark.createDataFrame(rows, "customerID long, email_address string, phone_number string")
    got = {r.customerID: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}
