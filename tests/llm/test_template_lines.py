from cardflow.llm.template_lines import without_boilerplate


def story(i):
    return "\n".join(f"tale {'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]} part {w} of its own making and length" for w in ("one", "two", "six"))


def test_recurring_templates_go_and_copies_stay(spark):
    names = ["Ann", "Bob", "Cid", "Dan", "Eve", "Flo", "Gus", "Hal", "Ida", "Jon", "Kit", "Lea"]
    rows = [(i, f"{story(i)}\nPosted for you by {names[i]} in the forum\n\nPage {i} of 99", "a") for i in range(12)]
    copied = story(50) + "\nand an end"
    rows += [(100 + i, copied, "b") for i in range(30)] + [(200, None, "c"), (201, "", "c"), (None, "Page 7 of 99", None), (202, " \n ", "c")]
    rows += [rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at string")
    cut = without_boilerplate(docs).collect()
    assert len(cut) == len(rows)
    texts = {r.doc_id: r for r in cut}
    for i in range(12):
        assert texts[i].text == story(i) + "\n" and texts[i].dropped_lines == 2 and texts[i]["at"] == "a"
    assert texts[100].text == copied and texts[100].dropped_lines == 0
    assert (texts[200].text, texts[201].text, texts[None].text, texts[202].text) == (None, "", "", " \n ")
    assert without_boilerplate(docs.limit(0)).count() == 0


def test_few_documents_are_not_enough(spark):
    docs = spark.createDataFrame([(i, story(i) + "\nPage 1 of 2") for i in range(9)], "doc_id long, text string")
    assert {r.dropped_lines for r in without_boilerplate(docs).collect()} == {0}
