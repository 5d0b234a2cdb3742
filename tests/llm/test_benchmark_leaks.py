from cardflow.llm.benchmark_leaks import find_leaks, without_leaks

# Questions made up for the test.
QUESTION = "Ann has 3 red apples and buys 12 more at the market; later she eats 3 of them. How many apples are left for Ann now?"
CHANGED = "Tom has 7 red apples and buys 41 more at the market; later she eats 7 of them. How many apples are left for Tom now?"
MUDDLED = "Tom has 7 red apples and buys 41 more at the market; later she eats 9 of them. How many apples are left for Sue now?"


def test_copies_and_changed_questions_are_found(spark):
    filler = "some other words that come before " * 5
    docs = spark.createDataFrame(
        [(1, filler + QUESTION + filler, "x"), (2, CHANGED, "x"), (3, MUDDLED, "x"), (4, filler, "x"), (5, None, "x"), (6, "", "x"),
         (1, "a second row", "x"), (None, QUESTION, "x"), (7, "Ann has 3 red apples and nothing else to say about any of this today", "x")],
        "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "What is this?"), (4, CHANGED)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.verbatim) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, True), (2, 1, False), (None, 1, True), (1, 4, False), (2, 4, True), (None, 4, False)}
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 7]
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert without_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_every_position_of_a_copied_question_is_found(spark):
    docs = spark.createDataFrame([(i, "word " * i + QUESTION.lower().replace("ann", "Ann").replace("how", "How")) for i in range(6)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert {r.doc_id for r in find_leaks(docs, benchmark).collect()} == set(range(6))


def test_letter_case_does_not_hide_a_copy(spark):
    texts = [QUESTION.upper(), QUESTION.lower(), QUESTION.title(), CHANGED.replace("Tom", "Ann").upper(), "SO: " + QUESTION.upper() + " ASK TOM OR SUE"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, QUESTION + " Ask Ann or Ann.")], "item_id long, text string")
    found = {(r.doc_id, r.verbatim) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(0, True), (1, True), (2, True), (3, False), (4, True)}


def test_questions_that_share_windows_are_all_found(spark):
    docs = spark.createDataFrame([(1, MUDDLED), (2, QUESTION)], "doc_id long, text string")
    longer = "Read all of this first. " + QUESTION + " Say why."
    benchmark = spark.createDataFrame([(1, QUESTION), (2, MUDDLED), (3, longer), (4, QUESTION)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.verbatim) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 2, True), (2, 1, True), (2, 2, False), (2, 3, True), (2, 4, True)}


def test_short_questions_are_found_at_every_position(spark):
    # Questions made up for the test.
    questions = ["How many legs do 3 healthy spiders have?", "Which of these old rivers is the longest one?", "Who wrote Faust?", "what is 12 times 7", "?!"]
    there = questions[:3] + ["what is 15 times 4"]
    docs = spark.createDataFrame([(10 * n + i, "word " * i + text + " word" * i) for n, text in enumerate(there) for i in range(4)]
                                 + [(90, "Who wrote Emma?"), (91, "?!")], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found} == {(10 * n + i, n, n < 3) for n in range(4) for i in range(4)}
