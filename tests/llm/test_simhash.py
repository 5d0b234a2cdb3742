import random
import re

import numpy as np
import pytest
import xxhash

from cardflow.llm import simhash


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    value = 0
    for bit in range(64):
        ones = sum(xxhash.xxh64_intdigest(s.encode(), 42) >> bit & 1 for s in shingles)
        value |= (2 * ones > len(shingles)) << bit
    return value


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "É ÀB c d E", "a b c d e f g " * 40, "x" * 5000 + " y"])
def test_fingerprint_is_the_bitwise_majority(text):
    got = simhash.fingerprint(None if text is None else text.encode())
    assert got % 2**64 == slow_fingerprint(text)


def components(values, max_bits):
    ids = sorted(values)
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and (values[i] ^ values[j]).bit_count() <= max_bits:
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_links_connect_exactly_the_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRED", 6)
    monkeypatch.setattr(simhash, "TOGETHER", 40)
    rnd = random.Random(5)
    values = [rnd.getrandbits(64) for _ in range(40)]
    for _ in range(260):  # drifting chains, so that groups are wider than one link
        v = rnd.choice(values[-60:])
        for _ in range(rnd.choice([1, 2, 4, 5, 6])):
            v ^= 1 << rnd.randrange(64)
        values.append(v)
    values = dict(enumerate(dict.fromkeys(values)))
    rows = [(int(np.uint64(v).view(np.int64)),) for v in values.values()]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long")).collect()
    of = {v: i for i, v in values.items()}
    parent = {i: i for i in values}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert (a ^ b).bit_count() <= 4
        i, j = find(of[a]), find(of[b])
        parent[max(i, j)] = min(i, j)
    assert {i: find(i) for i in values} == components(values, 4)


def test_cells_are_never_sent_whole_to_every_executor(spark, tmp_path):
    spark.range(1000).selectExpr("xxhash64(id) AS fingerprint").write.parquet(f"{tmp_path}/prints")
    shared = simhash.shared_cells(spark.read.parquet(f"{tmp_path}/prints"), 4, 8)
    shared.collect()
    assert "Broadcast" not in shared._jdf.queryExecution().executedPlan().toString()


def test_odd_rows_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text, "p"), (5, text, "q"), (5, text, "q"), (9, text + " end", None), (None, text, None),
            (7, None, ""), (8, "", ""), (6, "other words entirely here", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicates(docs)
    assert got.count() == len(rows)
    assert {(r.doc_id, r.component_id) for r in got.collect()} >= {(3, 3), (5, 3), (9, 3), (None, 3), (7, 7), (8, 7), (6, 6)}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 6, 7]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_of_each_group(docs).count() == 0
