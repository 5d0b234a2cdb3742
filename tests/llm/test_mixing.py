import random

import pytest

from cardflow.llm import mixing


def test_targets_share_and_stop_at_the_limit():
    got = mixing.targets([100, 1000, 1000], [3, 1, 2])
    assert got == pytest.approx([200, (3150 - 200) / 3, (3150 - 200) * 2 / 3])
    assert mixing.targets([0, 0], [3, 1]) == [0, 0]
    assert mixing.targets([], []) == []


def test_balance_keeps_both_totals():
    rnd = random.Random(3)
    sizes = [float(rnd.randrange(1, 5000)) for _ in range(500)]
    got = mixing.balance([0.3] * 500, sizes, [1.0] * 500, 5, True)
    assert set(got) <= {0.0, 1.0}
    assert abs(sum(got) - 150) <= 2
    assert abs(sum(g * s for g, s in zip(got, sizes)) - 0.3 * sum(sizes)) <= 2 * max(sizes)
    assert mixing.balance([0.5] * 4, [7.0] * 4, [1.0] * 4, 1, True).count(1.0) == 2


def test_chance_of_each_document_is_its_fraction():
    sizes = [1.0, 2.0, 5.0, 9.0, 30.0, 4.0]
    taken = [0.0] * 6
    for seed in range(4000):
        taken = [t + g for t, g in zip(taken, mixing.balance([0.25] * 6, sizes, [1.0] * 6, seed, False))]
    assert all(abs(t / 4000 - 0.25) < 0.05 for t in taken)


def test_mix_meets_targets_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 50)
    rnd = random.Random(8)
    rows = [(i, " ".join(["w"] * rnd.randrange(0, 90)), rnd.choice(["a", "b", "b", "b", "é", None])) for i in range(900)]
    rows += [(3, None, "a"), (None, "x y", "b"), (7, "w w w", "b"), (7, "w w w", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", mixing.F.lit("?"))
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    assert all(r.taken <= 2 * r["size"] for r in got)
    for source in ("a", "b", "é", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 90
        assert sum(r["size"] for r in own) == own[0].source_size
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    out = mixing.mixed_documents(docs)
    assert out.columns == [*docs.columns, "copies"]
    assert out.where("copies NOT IN (1, 2)").count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0
