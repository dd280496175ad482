import random

from digestline.operators.identity import identity_groups


def _components(edges, ids):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, n in edges:
        parent[find(("i", i))] = find(("n", n))
    groups = {}
    for i in ids:
        groups.setdefault(find(("i", i)), set()).add(i)
    names = {}
    for i, n in edges:
        names.setdefault(find(("n", n)), set()).add(n)
    out = {}
    for root, members in groups.items():
        for i in members:
            out[i] = (min(members), len(members), len(names.get(root, ())))
    return out


def test_identity_groups_match_union_find(spark):
    rnd = random.Random(4)
    rows = []
    for k in range(600):
        cid = f"id{rnd.randint(0, 250):03d}" if rnd.random() > 0.03 else None
        name = f"n{rnd.randint(0, 300):03d}" if rnd.random() > 0.1 else None
        rows.append((cid, name))
    # A long chain needs many hops.
    rows += [(f"ch{i:02d}", f"chain{i}") for i in range(12)] + [(f"ch{i + 1:02d}", f"chain{i}") for i in range(11)]
    rows.append(("id000", "id000"))  # an id and a name with equal text stay different nodes
    df = spark.createDataFrame(rows, "customerId string, regarding string")
    got = {r.customerId: (r.group_id, r.group_ids, r.group_names) for r in identity_groups(df).collect()}
    edges = {(c, n) for c, n in rows if c is not None and n is not None}
    ids = {c for c, _ in rows if c is not None}
    assert got == _components(edges, ids)


def test_identity_groups_close_long_chains_quickly(spark):
    n = 64
    rows = [(f"c{i:03d}", f"m{i:03d}") for i in range(n)] + [(f"c{i + 1:03d}", f"m{i:03d}") for i in range(n - 1)]
    rows.reverse()
    df = spark.createDataFrame(rows, "customerId string, regarding string")
    got = {r.customerId: (r.group_id, r.group_ids, r.group_names) for r in identity_groups(df).collect()}
    assert set(got.values()) == {("c000", n, n)}
