import itertools
import random
import re

import numpy as np

from cardflow.llm import line_quality as lq


def slow_report(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(again), len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_figures_equal_a_slow_count():
    rnd = random.Random(4)
    texts = [None, "", "\n \x0b", "é " * 30, "a|b #x"]
    for _ in range(60):
        words = [rnd.choice(["a", "b", "çé", "d*", "e f"]) for _ in range(rnd.randrange(80))]
        texts.append("".join(w + rnd.choice([" ", " ", "\n", "\t"]) for w in words))
    for text in texts:
        assert lq.assess((text or "").encode(), lq.LineModel())[:6] == slow_report(text)


def test_decoding_finds_the_best_labelling():
    rnd = np.random.default_rng(2)
    model = lq.LineModel(tuple(rnd.normal(size=len(lq.FEATURES))), 0.7)
    for _ in range(30):
        features = rnd.random((6, len(lq.FEATURES))) < 0.5
        scores = features @ np.array(model.weights)

        def value(labels):
            return sum(s for s, y in zip(scores, labels) if y) + model.same * sum(a == b for a, b in zip(labels, labels[1:]))

        best = max(value(y) for y in itertools.product([False, True], repeat=6))
        assert np.isclose(value(lq.decode_lines(features, model).tolist()), best)


def test_fitting_separates_lines():
    rnd = random.Random(1)
    documents = [([0b101000001 | (2 if y == 0 else 0)] * rnd.randrange(1, 60), y) for y in (0, 1) * 50]
    model = lq.fit_lines(documents)
    assert lq.decode_lines(np.array([[b == "1" for b in f"{0b101000001:09b}"[::-1]]] * 3), model).all()
    assert not lq.decode_lines(np.array([[b == "1" for b in f"{0b101000011:09b}"[::-1]]] * 3), model).any()
    assert lq.fit_lines([]) == lq.LineModel()


def test_held_out_documents_and_odd_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = lq.learn_lines(docs, labels.where("doc_id % 2 = 0"))
    rows = lq.quality_report(docs, model).join(labels, "doc_id").where("doc_id % 2 = 1 AND NOT base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.3 * len(bad)
    odd = spark.createDataFrame([(None, None, 1), (2, "", None), (2, "", None)], "doc_id long, text string, n_words int")
    assert [r.kept for r in lq.quality_report(odd, model).collect()] == [False] * 3
    assert lq.keep_good(odd, model).columns == odd.columns
    assert lq.quality_report(odd.limit(0), model).count() == 0
