"""Documents that hold benchmark questions, also when their names and numbers were changed.

Texts are brought to a template: numbers, numbers with a unit, and capitalised names become
typed slots, other words are lower-cased. The hash of every window of eight template words of
the benchmark is joined with that of every window of the documents. A shorter question is
one window of its own length. Capitals say nothing about names in a copy in other letter
case, so windows are also joined with all words in lower case, with and without number slots.

Where a window matches, question and document are laid side by side. The longest run of words
that agree is a leak if it has 13 words, or all of a shorter question, and if every slot value of
the question stands for one value in the document throughout: "3 apples ... 3" may become
"7 apples ... 7", but not "7 apples ... 9". Words agree if their template or their lower case is
equal. In text in capitals any word can so pass for a name, so the longest run in which only
numbers differ counts as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.expressions import let, same_text, sent_if_small
from cardflow.sources.workspace import written

WINDOW = 8
#: Words that a leak covers, unless the question is shorter.
COVERED = 13
#: Fewest words of a benchmark window that are not slots.
PLAIN = 3
#: Most windows of the benchmark, or documents to look at again, that are sent to every executor, about 40 bytes each.
BROADCAST_WINDOWS = 1_000_000

UNITS = ("km m cm mm mi ft in kg g mg lb oz l ml h min s ms mph hours hour minutes minute seconds second days day weeks week "
         "months month years year meters metres kilometers kilometres miles feet inches grams kilograms pounds ounces liters "
         "litres gallons dollars euros cents degrees percent")
_INSIDE = r"[\p{L}\p{M}\p{N}]"
_VALUE = rf"[0-9]++(?:[.,:/][0-9]++)*+(?: ?(?:{'|'.join(UNITS.split())}|%)(?!{_INSIDE}))?+|{_INSIDE}++"
NAME, NUMBER, MEASURE = "", "0", "0u"


def words_of(text: Column) -> Column:
    """The words of a text; a number is one word with its unit."""
    return F.regexp_extract_all(text, F.lit(_VALUE), F.lit(0))


def typed(word: Column) -> Column:
    """What a template has for a word. Words that begin with a digit or a capital (A to Z) are slots."""
    number = F.when(word.rlike("[0-9]$"), NUMBER).otherwise(MEASURE)
    return F.when(word < ":", number).when(word < "[", NAME).otherwise(F.lower(word))


def _without_case(word: Column) -> Column:
    """A word in lower case, or the slot of a number."""
    return F.when(word < ":", typed(word)).otherwise(F.lower(word))


#: What windows are made of: templates, words in which only numbers are slots, and plain words.
FORMS = (typed, _without_case, F.lower)


def _hashed(words: Column, form: Callable[[Column], Column], starts: Column, size: int) -> Column:
    """(at, window) of the windows of ``size`` words at ``starts``, with the words in one form; words beyond the end don't count."""
    return let(F.transform(words, lambda word: F.xxhash64(form(word))), lambda codes: F.transform(starts, lambda at: F.struct(
        at.alias("at"), F.xxhash64(*[F.get(codes, at + i) for i in range(size)]).alias("window"))))


def _windows(words: Column, sizes: list[int]) -> Column:
    """(at, window) of every window of the given sizes, in all forms.

    Plain words are only needed for windows that are mostly numbers, so texts with too few numbers skip them.
    """
    def starts(form: Callable[[Column], Column], size: int) -> Column:
        fits = F.size(words) >= size
        if form is F.lower:
            fits &= F.size(F.filter(words, lambda word: word < ":")) > size - PLAIN
        return F.when(fits, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))

    return F.flatten(F.array(*[_hashed(words, form, starts(form, size), size) for form in FORMS for size in sizes]))


def _telling_windows(words: Column, form: Callable[[Column], Column]) -> Column:
    """All windows of a question's words in one form, without those that are mostly slots."""
    windows = _hashed(words, form, F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0))), WINDOW)
    if form is F.lower:
        return windows
    plain = F.transform(words, lambda word: (~form(word).isin(NAME, NUMBER, MEASURE)).cast("int"))
    return let(plain, lambda p: F.filter(windows, lambda w: F.aggregate(
        F.slice(p, w["at"] + 1, WINDOW), F.lit(0), lambda a, b: a + b) >= PLAIN))


def question_windows(questions: DataFrame) -> DataFrame:
    """(window, question, at): every place of every window in ``questions``, which have (question, words)."""
    windows = F.flatten(F.array(*[_telling_windows(F.col("words"), form) for form in FORMS]))
    return questions.select("question", F.inline(windows)).distinct()


def _side_by_side(asked: Column, there: Column) -> Column:
    """Words of two texts as pairs, in lower case, and whether they agree; null beyond the end of either.

    ``slot`` is the question's word if it is a name or a number; ``named`` says that they agree and have the same name.
    """
    return F.zip_with(asked, there, lambda a, b: F.struct(
        F.lower(a).alias("asked"), F.lower(b).alias("there"), F.when(a < "[", F.lower(a)).alias("slot"),
        (_without_case(a) == _without_case(b)).alias("named"), ((typed(a) == typed(b)) | (F.lower(a) == F.lower(b))).alias("same")))


def _longest_run(pairs: Column, equal: str) -> Column:
    """(n_words, verbatim) of the longest run of pairs that are ``equal``; no words if a slot value stands for several."""
    def extend(done: Column, pair: Column) -> Column:
        run = F.when(pair[equal], done["run"] + 1).otherwise(0)
        better = run > done["size"]
        return F.struct((done["at"] + 1).alias("at"), run.alias("run"), F.when(better, run).otherwise(done["size"]).alias("size"),
                        F.when(better, done["at"] + 1).otherwise(done["end"]).alias("end"))

    def judged(run: Column) -> Column:
        slots = F.array_distinct(F.filter(run, lambda p: p["slot"].isNotNull()))
        return F.struct(F.when(F.size(slots) == F.size(F.array_distinct(slots["slot"])), F.size(run)).otherwise(0).alias("n_words"),
                        F.forall(run, lambda p: p["asked"] == p["there"]).alias("verbatim"))

    longest = F.aggregate(pairs, F.struct(*[F.lit(0).alias(x) for x in ("at", "run", "size", "end")]), extend)
    return let(let(longest, lambda x: F.slice(pairs, x["end"] - x["size"] + 1, x["size"])), judged)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_words, verbatim): the benchmark questions that documents hold.

    ``benchmark`` has (item_id, text). One row for each document and question; ``n_words`` is the length
    of the longest run that is a leak, and ``verbatim`` says that names and numbers are the
    question's own. Null texts and texts without words match nothing. Of a question with fewer than three words
    besides names and numbers, only copies with its own names are found, and with its own numbers if fewer than
    three words are no numbers. Rows that repeat an id count together. Other columns are ignored.
    """
    texts = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("code"), "text")
    questions = written(benchmark.where("text IS NOT NULL").groupBy(F.xxhash64("text").alias("question")).agg(
        words_of(F.min("text")).alias("words"), F.collect_set(F.struct("item_id")).alias("items")).where(F.size("words") > 0), "questions")
    short = questions.select(F.size("words").alias("size")).where(F.col("size") < WINDOW).distinct().collect()
    sizes = [WINDOW, *sorted(row["size"] for row in short)]
    places = written(question_windows(questions), "question-windows")
    index = places.groupBy("window").agg(F.collect_list(F.struct("question", "at")).alias("places"))
    index = F.broadcast(index) if places.count() <= BROADCAST_WINDOWS else index
    hashes = let(words_of(F.col("text")), lambda words: _windows(words, sizes))
    windows = texts.select("doc_id", "code", F.inline(hashes).alias("place", "window"))
    found = written(windows.join(index, "window").select("doc_id", "code", "place", F.inline("places"))
                    .select("doc_id", "code", "question", (F.col("place") - F.col("at")).alias("ahead")).distinct(), "leak-candidates")

    holding = written(found.select("doc_id", "code").distinct(), "leak-texts")
    w, d = sent_if_small(holding, BROADCAST_WINDOWS).alias("w"), texts.alias("d")
    held = d.join(w, same_text("d", "w"), "left_semi")
    held = held.dropDuplicates(["doc_id", "code"]).select("doc_id", "code", words_of(F.col("text")).alias("words")).alias("h")
    f = found.join(questions.withColumnRenamed("words", "asked"), "question").alias("f")
    first, ahead = F.greatest(-F.col("ahead"), F.lit(0)), F.greatest(F.col("ahead"), F.lit(0))
    size = F.size("asked") - first
    rows = f.join(held, same_text("f", "h")).select(
        F.col("f.doc_id").alias("doc_id"), "items", F.size("asked").alias("length"),
        _side_by_side(F.slice("asked", first + 1, size), F.slice("words", ahead + 1, size)).alias("pairs"))
    runs = rows.select("doc_id", "items", "length", F.inline(F.array(*[_longest_run(F.col("pairs"), equal) for equal in ("same", "named")])))
    return (runs.where(F.col("n_words") >= F.least(F.lit(COVERED), "length")).select("doc_id", F.inline("items"), "n_words", "verbatim")
            .groupBy("doc_id", "item_id").agg(F.max("n_words").alias("n_words"), F.max("verbatim").alias("verbatim")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` for whose id no leak was found, with all their columns."""
    d, leaked = docs.alias("d"), find_leaks(docs, benchmark).select("doc_id").distinct().alias("l")
    return d.join(leaked, F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")), "left_anti")
