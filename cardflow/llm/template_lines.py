"""Dropping boilerplate lines: a fixed-depth template tree finds lines that recur across documents.

A line goes down the tree by its number of words and its first three words, with words that
hold a digit taken as variable. In a leaf, a word that few documents have at its place is a
variable field as well; what remains is the line's template, if at least 60% of the words do.
"Posted by Ann in Rome" and "Posted by Bob in Oslo" so become "Posted by * in *".

A template is boilerplate if enough documents hold it that are otherwise original. Copies of a
document share every line without any of them being boilerplate, so documents that consist mainly
of recurring lines don't count, and groups of copies keep their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.expressions import let, same_text, sent_if_small
from cardflow.sources.workspace import written

LEADING = 3
FIXED_SHARE = 0.6
#: Part of a document's characters that may stand in recurring lines if it is to count as original.
SHARED_PART = 0.5
#: Most documents to look at again whose line numbers are sent to every executor.
BROADCAST_TEXTS = 200_000


_SPACE = r"[\x20\x09-\x0D]"
_WORD_WITH_DIGIT = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


def _words(line: Column) -> Column:
    """The words of a line; those that hold a digit become ``*``."""
    return F.split(F.when(line.rlike("[0-9]"), F.regexp_replace(line, _WORD_WITH_DIGIT, "*")).otherwise(line), f"{_SPACE}+")


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, code, at, part, leaf, line) of every line with a word; ``part`` is its share of the text."""
    rows = docs.select("doc_id", "code", F.length("text").alias("chars"), F.posexplode(F.split("text", "\n")).alias("at", "text"))
    place = F.transform(F.array(_words(F.col("text"))), lambda words: F.struct(
        F.xxhash64(F.size(words), F.slice(words, 1, LEADING)).alias("leaf"), F.xxhash64(words).alias("line")))
    return rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        "doc_id", "code", "at", (F.length("text") / F.col("chars")).cast("float").alias("part"), F.inline(place))


def _templates(docs: DataFrame, kinds: DataFrame, min_docs: int) -> DataFrame:
    """(leaf, line, template) for the lines of ``kinds`` that share a leaf with others and a template remains of."""
    several = kinds.groupBy("leaf").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("leaf")
    wanted = written(kinds.join(several, "leaf").groupBy("place.doc_id", "place.code")
                     .agg(F.collect_list(F.struct("leaf", "line", "docs", "place.at")).alias("wanted")), "lines-to-compare")
    held = docs.alias("d").join(sent_if_small(wanted, BROADCAST_TEXTS).alias("w"), same_text("d", "w"))
    texts = held.select(F.inline(let(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda w: F.struct(
        w["leaf"].alias("leaf"), w["line"].alias("line"), w["docs"].alias("docs"), F.get(lines, w["at"]).alias("text")))))).dropDuplicates(["leaf", "line"])
    words = written(texts.select("leaf", "line", "docs", F.posexplode(_words(F.col("text"))).alias("at", "word")), "template-words")
    fixed = (words.groupBy("leaf", "at", "word").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
             .select("leaf", "at", "word", F.lit(True).alias("fixed")))
    return (words.join(fixed, ["leaf", "at", "word"], "left").groupBy("leaf", "line")
            .agg(F.bit_xor(F.when(F.col("fixed"), F.xxhash64("at", "word"))).alias("template"),
                 F.count("fixed").alias("fixed"), F.count(F.lit(1)).alias("size"))
            .where(F.col("fixed") >= FIXED_SHARE * F.col("size")).select("leaf", "line", "template"))


def boilerplate_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """(doc_id, code, at): the numbers, from 0, of each text's boilerplate lines, in order.

    ``docs`` has (doc_id, code, text), ``code`` being a hash of the text.
    """
    lines = written(_lines(docs), "lines")
    leaves = lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") >= min_docs).select("leaf")
    shared = written(lines.join(leaves, "leaf"), "shared-lines")
    kinds = written(shared.groupBy("leaf", "line", "doc_id", "code").agg(F.min("at").alias("at")).groupBy("leaf", "line").agg(
        F.count(F.lit(1)).alias("docs"), F.min(F.struct("doc_id", "code", "at")).alias("place")), "line-kinds")
    template = F.coalesce("template", "line").alias("template")
    named = shared.join(_templates(docs, kinds, min_docs), ["leaf", "line"], "left").select(
        "doc_id", "code", "at", "part", "leaf", template)
    named = written(named.groupBy("leaf", "template", "doc_id", "code").agg(
        F.sum("part").alias("part"), F.collect_set("at").alias("at")), "templates")

    def held_by_enough(rows: DataFrame) -> DataFrame:
        return rows.groupBy("leaf", "template").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= min_docs).drop("docs")

    recurring = written(named.join(held_by_enough(named), ["leaf", "template"]), "recurring-templates")
    original = recurring.groupBy("doc_id", "code").agg(F.sum("part").alias("part")).where(F.col("part") <= SHARED_PART)
    in_original = recurring.alias("r").join(original.alias("o"), same_text("r", "o"), "left_semi")
    return (recurring.join(held_by_enough(in_original), ["leaf", "template"]).groupBy("doc_id", "code")
            .agg(F.array_sort(F.flatten(F.collect_list("at"))).alias("at")))


def without_boilerplate(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``, and ``dropped_lines``, how many were cut.

    Every row and every other column stays; a column named ``dropped_lines`` is replaced. A line is cut if
    at least ``min_docs`` otherwise original documents hold its template. Lines without a word stay. Null and
    empty texts stay as they are; a text of boilerplate alone becomes empty. Rows that repeat an id and a text
    are one document.
    """
    code = F.xxhash64(F.coalesce("text", F.lit("")))
    found = boilerplate_lines(docs.where("text != ''").select("doc_id", code.alias("code"), "text"), min_docs).alias("b")
    rows = docs.drop("dropped_lines").select(F.struct("*").alias("row"), "doc_id", code.alias("code")).alias("d")

    def cut(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform("at", lambda at: at + 1))
        ends = F.concat("at", F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")

    kept = F.when(F.col("at").isNull(), F.col("row.text")).otherwise(let(F.split("row.text", "\n"), cut))
    columns = [kept.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "dropped_lines"]
    return rows.join(found, same_text("d", "b"), "left").select(*columns, F.coalesce(F.size("at"), F.lit(0)).alias("dropped_lines"))
