import random
from collections import Counter
from glob import glob

import numpy as np
import pytest

from cardflow.llm import repeats, suffix_repeats
from cardflow.llm.reference_parse import remove_copied
from cardflow.llm.suffix_repeats import remove_repeats


def test_anchors_are_first_minima():
    rnd = random.Random(1)
    for _ in range(50):
        values = [rnd.randrange(6) for _ in range(rnd.randrange(1, 60))]
        reach = rnd.randrange(1, 12)
        want = sorted({min(range(i, i + reach), key=lambda j: (values[j], j)) for i in range(len(values) - reach + 1)})
        assert repeats.anchors(np.array(values), reach).tolist() == want


def texts_with_repeats(seed, words):
    """Texts that share passages of all lengths, with copies, periodic text and odd rows."""
    rnd = random.Random(seed)
    passages = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(3, 60))) for _ in range(6)]
    texts = [None, "", " \n", "é" * 70, "ab" * 50, "ab" * 45 + "c"]
    for _ in range(40):
        parts = [rnd.choice(passages) if rnd.random() < .5 else " ".join(rnd.choice(words) for _ in range(rnd.randrange(1, 30)))
                 for _ in range(rnd.randrange(1, 5))]
        text = rnd.choice([" ", "\n", "  "]).join(parts)
        texts.append(text[rnd.randrange(5):])
    return texts + rnd.sample(texts, 6)


@pytest.mark.parametrize(("length", "together"), [(24, 8192), (60, 8192), (60, 2)])
def test_removed_bytes_equal_brute_force(spark, length, together, monkeypatch):
    monkeypatch.setattr(suffix_repeats, "TOGETHER", together)
    monkeypatch.setattr(suffix_repeats, "GROUP", 4)
    words = [f"w{i}é" for i in range(40)]
    texts = texts_with_repeats(length, words)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = {}
    for k, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        want[k] = (len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = remove_repeats(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == want
    for row in rows:
        ends = [0, *[x for run in row.removed for x in run], row.n_bytes]
        assert b"".join(data[row.doc_id][a:b] for a, b in zip(ends[::2], ends[1::2])) == bytes(row.kept)
    assert sum(w[1] for w in want.values()) > 500


def test_removed_words_equal_brute_force(spark):
    texts = texts_with_repeats(7, [f"w{i}" for i in range(25)])
    data = [(t or "").split() for t in texts]
    seen, want = set(), {}
    for k, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - 19):
            window = tuple(d[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want[k] = (len(d), sum(gone), " ".join(w for w, g in zip(d, gone) if not g))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = remove_copied(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == want
    for r in rows:
        for start, end, source, at in r.factors:
            assert end - start >= 20 and (source, at) < (r.doc_id, start)
            assert data[r.doc_id][start:end] == data[source][at:at + end - start]


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(90))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (4, "short")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0] + [len(text)] * 3
    assert sorted(r.n_removed for r in remove_copied(docs).collect()) == [0, 0, 90, 90]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(none).count() == remove_copied(none).count() == 0


def test_large_tables_between_steps_are_removed(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, "new " + text)], "doc_id long, text string")
    root = spark.conf.get("spark.checkpoint.dir")
    before = {name: set(glob(f"{root}/cardflow/{name}/*")) for name in ("anchors", "boundary-windows", "repeated-anchors")}
    assert [r.n_removed for r in remove_copied(docs).orderBy("doc_id").collect()] == [0, 60]
    left = {name: set(glob(f"{root}/cardflow/{name}/*")) - old for name, old in before.items()}
    assert not left["anchors"] and not left["boundary-windows"] and left["repeated-anchors"]
