import numpy as np

from cardflow.llm import passage_quality as pq


def test_slopes_match_small_steps():
    rnd = np.random.default_rng(3)
    figures, starts, labels = rnd.random((9, pq.FIGURES)), np.array([0, 4, 5]), np.array([1.0, 0.0, 1.0])
    model = pq.fit([(figures[:4], 1), (figures[4:5], 0), (figures[5:], 1)], rounds=3)

    def loss():
        score = model.forward(figures, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, slope in model.slopes(model.forward(figures, starts), labels).items():
        flat, at = model.weights[name].reshape(-1), slope.size // 2
        flat[at] += 1e-5
        more = loss()
        flat[at] -= 2e-5
        less = loss()
        flat[at] += 1e-5
        assert np.isclose((more - less) / 2e-5, slope.reshape(-1)[at], atol=1e-6)


def test_held_out_documents_and_odd_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = pq.learn(docs, labels.where("doc_id % 4 != 2"), sample=1500)
    held = labels.where("doc_id % 4 = 2")
    rows = pq.score_documents(docs, model).join(held, "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad[None]).mean() >= 0.95
    assert (good >= 0.7).mean() >= 0.95
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert len({r.score for r in pq.score_documents(odd, model).collect()}) == 1
    blank = pq.learn(odd, labels.limit(0))
    assert [r.score for r in pq.score_documents(odd, blank).collect()] == [0.5] * 3
    assert pq.score_documents(odd.limit(0), blank).count() == 0
