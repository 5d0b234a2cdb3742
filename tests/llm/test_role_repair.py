import heapq
import random
import re

from pyspark.sql import functions as F

from cardflow.llm.role_repair import cheapest_edits, repair

SOUND = re.compile(r"(s?(ua)+)?\Z")


def cheapest_by_search(symbols):
    """The cheapest audit, alphabetically first, found by trying every edit in order of cost."""
    queue = [(0, "", 0, "")]
    seen = set()
    while queue:
        cost, audit, row, roles = heapq.heappop(queue)
        if row == len(symbols) and SOUND.match(roles):
            return cost, audit
        # Of equal rows and last roles, the first to leave the queue is the cheapest and first.
        if (row, roles[-1:], len(roles) > 0) in seen or not re.match(r"s?(ua)*u?\Z", roles):
            continue
        seen.add((row, roles[-1:], len(roles) > 0))
        for role in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", row, roles + role))
        if row < len(symbols):
            symbol = symbols[row]
            heapq.heappush(queue, (cost + 2, audit + "D", row + 1, roles))
            if symbol != "x":
                cut = 5 if symbol in "SUA_" else 0
                if symbol.lower() in "sua":
                    heapq.heappush(queue, (cost + cut, audit + "K", row + 1, roles + symbol.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + cut + 1, audit + "R", row + 1, roles + role))


def test_edits_are_those_of_a_search_over_all_edits():
    draw = random.Random(5)
    for _ in range(3000):
        symbols = "".join(draw.choice("suaSUA-_xuaua") * draw.choice((1, 1, 2, 3)) for _ in range(draw.randrange(7)))
        cost, audit, _ = cheapest_edits(symbols)
        assert (cost, audit) == cheapest_by_search(symbols), symbols


def test_long_runs_cost_what_their_edits_cost():
    for symbols in ("u" * 50_001 + "a", "x" * 30_000 + "S" * 9_999):
        cost, audit, _ = cheapest_edits(symbols)
        cut = sum(5 for edit, symbol in zip(audit.replace("I", ""), symbols) if edit != "D" and symbol in "SUA_")
        assert cost == cut + sum({"K": 0, "R": 1, "D": 2, "I": 5}[edit] for edit in audit)
    assert cheapest_edits("u" * 50_001 + "a")[0] == 25_000


def rows_of(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")


def test_faults_and_repaired_turns(spark):
    # Made-up chats: a repeated turn, a blank answer, a question cut off, null fields, equal turn numbers.
    found = repair(rows_of(spark, [
        (1, 0, "user", "Hi.", 1), (1, 1, "user", "Hi.", 2), (1, 4, "assistant", "Yes. \n", 3),
        (2, 0, "user", "Why?", 1), (2, 1, "assistant", " \t", 1),
        (3, 0, "system", "Be kind.", 1), (3, 1, "user", "And so", 1), (3, 2, "assistant", "So.", 1),
        (4, None, None, None, 1),
        (5, None, "user", "A.", 1), (5, 7, "assistant", "B!", 1),
    ])).orderBy("conv_id").collect()
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired]) for r in found}
    assert got == {
        1: (2, 0, 1, 0, 1, 2, "KDK", [("user", "Hi."), ("assistant", "Yes. \n")]),
        2: (0, 1, 0, 0, 0, 4, "DD", []),
        3: (0, 0, 0, 1, 0, 3, "RDK", [("user", "Be kind."), ("assistant", "So.")]),
        4: (0, 1, 0, 0, 0, 2, "D", []),
        5: (0, 0, 0, 0, 0, 0, "KK", [("user", "A."), ("assistant", "B!")]),
    }


def test_no_rows_and_no_conversations(spark):
    assert repair(rows_of(spark, [])).count() == 0
    assert repair(rows_of(spark, []).withColumn("audit", F.lit(1))).columns[-1] == "repaired"
