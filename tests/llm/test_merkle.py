import random
from hashlib import sha256

from hourlake.llm.merkle import BLOCK, manifest, record_digest

KIND = "doc_id long, lang string, leaf string, found string, Root int"


def hashed(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def fold(nodes, at):
    """Last node of a list of nodes, and the siblings on the way from one of them."""
    siblings = []
    while len(nodes) > 1:
        first = at - at % 8
        siblings += nodes[first:at] + nodes[at + 1 : first + 8]
        nodes, at = [hashed(nodes[i : i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings


def brute(rows):
    """Subroot, root, proof and the root with the found digest, for every record."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [r[2] for r in groups[g]] for g in names}
    tops = [fold(leaves[g], 0)[0] for g in names]
    for n, g in enumerate(names):
        for i, r in enumerate(groups[g]):
            top, own = fold(leaves[g], i)
            root, above = fold(tops, n)
            found = root
            if r[2] != r[3]:
                changed = leaves[g][:i] + [r[3]] + leaves[g][i + 1 :]
                found = fold(tops[:n] + [fold(changed, 0)[0]] + tops[n + 1 :], 0)[0]
            yield r[0], r[2], top, root, hashed(own + above), found


def test_same_tree_as_folding_all_records(spark):
    """One group is larger than a block, so its nodes lie on several tiers."""
    rng = random.Random(1)
    rows = []
    for lang, n in [("a", BLOCK + 70), ("b", 65), (None, 9), ("é", 8), ("Z", 1), ("z", 2)] + [(f"x{i}", 1) for i in range(70)]:
        for _ in range(n):
            leaf = hashed([str(len(rows))])
            rows.append((len(rows) * 7 % 3000, lang, leaf, leaf if rng.random() < 0.7 else hashed(["x"]), 0))
    rows += [rows[5], rows[5], (None, "a", "0" * 64, "0" * 64, 0)]
    got = manifest(spark.createDataFrame(rows, KIND).repartition(5), "lang", "doc_id").collect()
    order = lambda r: (str(r[0]), *r[1:])
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.found_root) for r in got), key=order) == sorted(brute(rows), key=order)
    changed = {(r[0], r[2]) for r in rows if r[2] != r[3]}
    assert all(bool(r.copied) == ((r.doc_id, r.leaf) in changed) for r in got)


def test_no_records_and_one(spark):
    none = spark.createDataFrame([], KIND)
    assert manifest(none, "lang", "doc_id").count() == 0
    one = manifest(spark.createDataFrame([(1, None, "a", "b", 0)], KIND), "lang", "doc_id").first()
    assert (one.leaf, one.root, one.found_root, one.proof) == ("a", "a", "b", hashed([]))


def test_digest_of_values_and_nulls(spark):
    row = spark.createDataFrame([(12, "é", None)], "a long, b string, c string").select(record_digest("a", "b", "c")).first()
    assert row[0] == sha256("2:122:é-".encode()).hexdigest()
