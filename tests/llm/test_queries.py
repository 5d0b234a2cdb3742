"""What the corpus queries return for a small table, against plain Python versions of their definitions."""

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import pytest
import xxhash

from cardflow.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(tables):
    rows = duckdb.sql(f"SELECT doc_id, text, source, lang FROM read_parquet('{tables}/documents.parquet') ORDER BY doc_id").fetchall()
    return {r[0]: r[1:] for r in rows}


def answers(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    found = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def digest(data):
    return sha256(data).hexdigest()


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, tables, docs):
    prints = {d: fingerprint(text) for d, (text, *_) in docs.items()}
    group = {d: d for d in docs}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in docs:
        for b in docs:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = sorted((top(a), top(b)))
                group[y] = x
    want = {d: (f"{prints[d]:016x}", top(d)) for d in docs}
    assert answers(queries.simhash_near_duplicates(spark, tables), "fingerprint", "component_id") == want


def base_figures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, held = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            held |= set(range(i, i + 8))
    failed = len(words) < 20 or 100 * len(held) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(held), failed


def test_quality_figures(spark, tables, docs):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    report = queries.line_quality_rules(spark, tables)
    assert answers(report, *columns) == {d: base_figures(text) for d, (text, *_) in docs.items()}
    assert report.where("base_failed AND kept").count() == 0


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(re.sub("[^0-9]", "", t)) <= 19 and luhn(re.sub("[^0-9]", "", t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
}


def test_personal_data_by_rule(spark, tables, docs):
    want = {}
    for d, (text, *_) in docs.items():
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, valid)) in enumerate(RULES.items())
                 for m in re.finditer(pattern, text or "") if valid(m[0])]
        counts = Counter(i for _, i, _ in spans)
        want[d] = (*(counts[i] for i in range(4)), digest(",".join(s for *_, s in sorted(spans)).encode()))
    assert answers(queries.personal_data_spans(spark, tables), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want


def test_bytes_left_without_repeated_strings(spark, tables, docs):
    data = {d: (text or "").encode() for d, (text, *_) in docs.items()}
    times = Counter(hash(t[i:i + 400]) for t in data.values() for i in range(len(t) - 399))
    want = {}
    for d, t in data.items():
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - 399):
            if times[hash(t[i:i + 400])] > 1:
                gone[i:i + 400] = b"\x01" * 400
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        want[d] = (len(t), sum(gone), runs, digest(bytes(b for b, g in zip(t, gone) if not g)))
    assert answers(queries.repeated_byte_strings(spark, tables), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_words_left_without_copied_windows(spark, tables, docs):
    seen, want = set(), {}
    for d, (text, *_) in docs.items():
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = hash(tuple(words[i:i + 20]))
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want[d] = (len(words), sum(gone), digest(" ".join(w for w, g in zip(words, gone) if not g).encode()))
    assert answers(queries.copied_word_windows(spark, tables), "n_words", "n_removed", "kept_sha256") == want


def test_quality_scores_have_folds_and_a_threshold(spark, tables, docs):
    got = answers(queries.document_quality_scores(spark, tables), "held_out", "score", "predicted")
    assert {d: g[0] for d, g in got.items()} == {d: crc32(str(d).encode()) % 4 == 2 for d in docs}
    assert all(0 <= score <= 1 and predicted == (score >= 0.7) for _, score, predicted in got.values())


def test_mix_meets_its_targets(spark, tables, docs):
    got = answers(queries.source_mix(spark, tables), "size", "source_size", "target", "taken")
    sizes, taken = Counter(), Counter()
    for d, (text, source, _) in docs.items():
        assert got[d][0] == len(WORD.findall(text or "")) and got[d][3] <= 2 * got[d][0]
        sizes[source] += got[d][0]
        taken[source] += got[d][3]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if full else unit * weight[s] for s in full or free}
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    for d, (_, source, _) in docs.items():
        assert got[d][1:3] == (sizes[source], pytest.approx(target[source]))
    largest = max(size for size, *_ in got.values())
    assert all(abs(taken[s] - target[s]) <= largest for s in names)
