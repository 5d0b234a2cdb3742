from hashlib import sha256

import pytest

from cardflow.llm.manifest import build, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def up(nodes):
    """The top of a tree, and for each node the siblings on its way there."""
    beside = [[] for _ in nodes]
    groups = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k, members in enumerate(groups[at:at + 16]):
                for i in members:
                    beside[i] += run[:k] + run[k + 1:]
            above.append(digest(*run))
            joined.append([i for members in groups[at:at + 16] for i in members])
        nodes, groups = above, joined
    return nodes[0], beside


def expected(rows):
    """doc_id -> (leaf, subroot, siblings), and the root, hashed level by level in plain Python."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r[0], leaf(r)) for r in rows if r[1] == s) for s in sources}
    tops = {s: up([d for _, d in trees[s]]) for s in sources}
    root, over = up([tops[s][0] for s in sources])
    found = {}
    for s, higher in zip(sources, over, strict=True):
        for (doc, d), beside in zip(trees[s], tops[s][1], strict=True):
            found[doc] = (d, tops[s][0], digest(*beside, *higher))
    return found, root


@pytest.fixture
def rows():
    # Sources of 300, 17, 16, 1 and a few documents, one of them null; more sources than one run holds.
    sizes = {"web": 300, None: 17, "": 16, "é": 1} | {f"s{i}": 2 for i in range(15)}
    named = [source for source, n in sizes.items() for _ in range(n)]
    return [(i * 7 % 1000, s, None if i % 3 else "en", i, None if i % 50 == 0 else f"Text {i} é", "x") for i, s in enumerate(named)]


def test_tree_and_proofs_equal_plain_hashing(spark, rows):
    manifest = build(spark.createDataFrame(rows, SCHEMA))
    changed = [(*r[:4], "other" if r[0] % 5 == 0 else r[4], r[5]) for r in rows if r[0] != 7]
    found, root = expected(rows)
    got = verify(manifest, spark.createDataFrame(changed, SCHEMA)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.proof_sha256) for r in got} == found
    assert {r.root for r in got} == {root}
    for r in got:
        assert r.verified == (r.doc_id % 5 != 0 and r.doc_id != 7), r
        assert (r.folded_root is None) == (r.doc_id == 7)
    # A changed document leads to the root that a corpus with this one change has.
    one = next(r for r in got if r.doc_id == 35)
    assert one.folded_root == expected([(*r[:4], "other", "x") if r[0] == 35 else r for r in rows])[1]


def test_lone_repeated_and_no_rows(spark):
    row = (1, "web", "en", 3, "abc", "x")
    lone = verify(build(spark.createDataFrame([row], SCHEMA)), spark.createDataFrame([row], SCHEMA)).first()
    assert lone.leaf == lone.subroot == lone.root == lone.folded_root == leaf(row)
    assert lone.proof_sha256 == digest() and lone.verified
    twice = spark.createDataFrame([row, row], SCHEMA)
    assert [r.verified for r in verify(build(twice), twice).collect()] == [True, True]
    none = spark.createDataFrame([], SCHEMA)
    assert build(none).root == digest() and verify(build(none), none).count() == 0
