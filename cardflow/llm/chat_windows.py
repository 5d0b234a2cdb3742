"""Chat transcripts formatted as training windows of a bounded number of tokens.

Every turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
Control strings inside a text are escaped by one more backslash between ``<`` and ``|``, so
no text can end its turn or open another, and reading a window gives back every text exactly.

Prefix sums of the turns' tokens choose the windows: each takes whole turns up to the budget.
A window after the first starts with the conversation's system turn and the latest turns
before it, as many as the history budget holds. Only assistant texts that are new in a
window are targets, so each is learned once however often it is repeated as history.

Long conversations are cut into blocks of turn numbers that are formatted on their own, so
no task holds a whole conversation; a block starts a new window and gets its history from
the turns before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.sources.workspace import written

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|break|>"
BUDGET, HISTORY = 1024, 256
BLOCK, RECENT = 256, 8
SENT_CHARS = 1 << 22


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def word_pieces(text: Column) -> Column:
    """Words, numbers and single symbols of a text: an estimate of its tokens without a vocabulary."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]"))


def _with(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns, each computed once per row even if lambdas below refer to it."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _sums(sizes: Column) -> Column:
    """The sum of all sizes before each place, and of all of them."""
    return F.aggregate(sizes, F.array(F.lit(0).cast("long")), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))


def _opening_turns(turns: DataFrame, block: int) -> DataFrame:
    """The first system turn of each conversation that has several blocks."""
    first = F.min(F.when(F.col("role") == "system", F.struct("turn", "text", "tokens")))
    found = turns.groupBy("conv_id").agg(first.alias("opening"), F.min("block").alias("first"), F.max("block").alias("last"))
    found = written(found.where("opening IS NOT NULL AND first < last").select(F.col("conv_id").alias("of"), "opening"), "chat-openings")
    chars = found.agg(F.coalesce(F.sum(F.length("opening.text") + 100), F.lit(0))).first()[0]
    return F.broadcast(found) if chars <= SENT_CHARS else found


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                   tokens: Callable[[Column], Column] = word_pieces, block: int = BLOCK, recent: int = RECENT) -> DataFrame:
    """One row per window of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id; ``block`` and ``window``, which order a conversation's windows; ``text``; ``repeated``, how
    many turns at its start stand in an earlier window too; ``targets``, the (start, end) of every text to learn,
    in characters of ``text``; ``n_tokens``. A window exceeds the budget only if its one new turn leaves no room.

    Turns go by ``turn``, nulls first, then by role and text; repeated rows are turns of their own. A null role
    or text counts as empty. ``tokens`` counts the tokens of a text; four more are added for its markers.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        (tokens(text) + 4).cast("long").alias("tokens"),
        F.coalesce(F.floor(F.col("turn") / block), F.lit(-1 << 62)).cast("long").alias("block"))
    # The last turns of a block are also the history of the next one.
    late = F.coalesce(F.pmod("turn", F.lit(block)) >= block - recent, F.lit(False))
    dealt = rows.withColumn("ahead", F.explode(F.when(late, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    turn = F.struct("turn", "role", "text", "tokens", (F.col("ahead") == 1).alias("old"))
    blocks = dealt.groupBy("conv_id", (F.col("block") + F.col("ahead")).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))

    opening = _opening_turns(rows, block)
    own = F.get(F.filter("turns", lambda t: t["role"] == "system"), F.lit(0))
    known = F.coalesce(F.col("opening"), F.struct(own["turn"], own["text"], own["tokens"]))
    blocks = blocks.where(F.exists("turns", lambda t: ~t["old"])).join(
        opening, F.col("conv_id").eqNullSafe(F.col("of")), "left").withColumn("opening", known).drop("of")

    blocks = _with(
        blocks,
        heads=F.transform("turns", lambda t: F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))),
        bodies=F.transform("turns", lambda t: escape(t["text"])),
        sizes=_sums(F.transform("turns", lambda t: t["tokens"])),
        old=F.size(F.filter("turns", lambda t: t["old"])),
        system=F.array_position(F.transform("turns", lambda t: t["role"]), "system").cast("int") - 1,
    )
    blocks = _with(
        blocks,
        pieces=F.transform(F.arrays_zip("heads", "bodies"), lambda p: F.concat(p["heads"], p["bodies"], F.lit(f"{END}\n"))),
        lead=F.concat(F.lit(f"{START}system\n"), escape(F.col("opening.text")), F.lit(f"{END}\n")),
        room=F.lit(budget - history) - F.coalesce(F.col("opening.tokens"), F.lit(0)),
    )
    count = F.size("turns")

    def add(starts: Column, i: Column) -> Column:
        start = F.element_at(starts, -1)
        room = F.when(start == 0, F.lit(budget)).otherwise(F.col("room"))
        full = F.get("sizes", i + 1) - F.get("sizes", start) > room
        return F.when(full, F.concat(starts, F.array(i))).otherwise(starts)

    blocks = _with(
        blocks,
        chars=_sums(F.transform("pieces", lambda p: F.length(p).cast("long"))),
        starts=F.concat(F.aggregate(F.sequence(F.col("old"), count - 1), F.array(F.col("old")), add), F.array(count)),
    )
    windows = blocks.select("*", F.posexplode(F.slice("starts", 1, F.size("starts") - 1)).alias("window", "start"))
    windows = _with(
        windows,
        until=F.get("starts", F.col("window") + 1),
        since=F.size(F.filter("sizes", lambda s: s < F.get("sizes", F.col("start")) - history)),
    )
    # The system turn stands in this block or, unless that is another one, before it.
    here = F.get("turns", F.col("system"))["turn"].eqNullSafe(F.col("opening.turn")) & (F.col("system") >= 0)
    led = F.col("opening.text").isNotNull() & F.when(here, F.col("system") < F.col("since")).otherwise(True)
    windows = _with(windows, before=F.when(led, F.col("lead")).otherwise(""), led=led)

    def target(i: Column) -> Column:
        start = F.length("before") + F.get("chars", i) - F.get("chars", F.col("since")) + F.length(F.get("heads", i))
        return F.struct(start.alias("start"), (start + F.length(F.get("bodies", i))).alias("end"))

    new = F.sequence(F.col("start"), F.col("until") - 1)
    return windows.select(
        "conv_id", "block", "window",
        F.concat(F.col("before"), F.array_join(F.slice("pieces", F.col("since") + 1, F.col("until") - F.col("since")), "")).alias("text"),
        (F.col("start") - F.col("since") + F.col("led").cast("int")).alias("repeated"),
        F.transform(F.filter(new, lambda i: F.get("turns", i)["role"] == "assistant"), target).alias("targets"),
        (F.get("sizes", F.col("until")) - F.get("sizes", F.col("since"))
         + F.when(F.col("led"), F.col("opening.tokens")).otherwise(0)).alias("n_tokens"))


def read_windows(windows: DataFrame, *keep: str) -> DataFrame:
    """What formatted windows say: conv_id, block, window, their new ``turns`` (role, text) and the texts to ``learn``,
    with the columns named in ``keep``."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(head) + 2, F.length(part) - F.length(head) - len(END) - 2)
        return F.struct(unescape(F.replace(head, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    opened = _with(windows, parts=F.split("text", r"<\|im_start\|>"))
    new = F.slice("parts", F.col("repeated") + 2, F.size("parts"))
    learn = F.transform("targets", lambda t: unescape(F.substr(F.col("text"), (t["start"] + 1).cast("int"), (t["end"] - t["start"]).cast("int"))))
    return opened.select("conv_id", "block", "window", F.transform(new, turn).alias("turns"), learn.alias("learn"), *keep)
