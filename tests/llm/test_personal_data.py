import random
import re

from cardflow.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def spans_by_rule(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in match.group().split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((match.start(), order, kind, match.end()))
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_spans_by_rule_equal_plain_search(spark):
    # Numbers and addresses made up for the test.
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+49", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.08.9.1",
             "ann.b+c@mail.example.com", "a@b", "x@y.z@u.v", "@", "é", "\x01", "-", "(", "7", "2 3", "12345678901234567890", "\n", "und.", "5 - 6"]
    rnd = random.Random(3)
    texts = [None, "", "é" * 9] + ["".join(rnd.choice(parts) + rnd.choice(["", " ", " ", "  "]) for _ in range(rnd.randrange(1, 14)))
                                   for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a@b.c", "x")] * 2, "doc_id long, text string, spans string")
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert [tuple(s) for s in row.spans if s.kind in PATTERNS] == spans_by_rule(row.text)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_secrets_are_learned_and_plain_codes_left(spark):
    rnd = random.Random(5)
    texts = []
    for i in range(300):  # Keys made up for the test.
        code = "".join(rnd.choice("0123456789abcdef") for _ in range(40))
        texts.append(f'so token = "{code}" end' if i % 2 else f"see part-number-{i:05d}-of-this-catalogue now")
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [s.kind for s in r.spans].count("code") for r in rows}
    assert all(found[i] == i % 2 for i in range(300))


def test_phone_numbers_without_a_plus_are_found_and_order_numbers_left(spark):
    rnd = random.Random(7)

    def number(*sizes):
        return [str(rnd.randrange(10 ** (n - 1), 10 ** n)) for n in sizes]

    def phone():
        return rnd.choice(["{} ({}) {}-{}", "{} {} {} {}"]).format(*number(2, 3, 3, rnd.choice([3, 4])))

    def texts(plus, rows):  # Numbers made up for the test; even rows hold a phone number.
        return [f"{rnd.choice(['phone:', 'call', 'ask us,'] if plus else ['phone:', 'call'])} {plus}{phone()} today" if i % 2 == 0
                else f"{rnd.choice(['order', 'part', 'see'])} {number(rnd.choice([8, 12]))[0]} today" for i in range(rows)]

    def proposals(rows):
        docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc long, text string")
        return personal_data.candidates(docs)

    model = personal_data.learn_spans(proposals(texts("+", 600)))
    held_out = proposals(texts("", 200)).where("NOT valid")
    found = [r.doc % 2 == 0 for r in model.accepted(held_out).collect()]
    assert sum(found) >= 0.9 * 100 and sum(found) >= 0.95 * len(found)


def test_every_proposal_that_a_rule_decides_is_learned_from(spark):
    # Order numbers and a phone number made up for the test.
    docs = spark.range(9000).selectExpr("id AS doc", "if(id % 9 = 0, '+49 170 5550123', concat('order ', 10000000 + id)) AS text")
    rows = personal_data.known_proposals(personal_data.candidates(docs))
    assert {r.label: r.times for r in rows.groupBy("label").agg({"times": "sum"}).toDF("label", "times").collect()} == {0.0: 8000, 1.0: 1000}
