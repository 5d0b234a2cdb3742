"""Removing word sequences copied from earlier documents, by relative Lempel-Ziv parsing.

Every document is written as factors: stretches of words copied from a place in an
earlier document (or earlier in the same one), with new words between them. The
reference is the corpus itself, indexed in blocks: a block is the context of an anchor
(see ``repeats``), up to 35 words, and the index knows where each block occurs first.

The parser is greedy: while the next block of the document continues in the same source,
the factor grows. A window of 20 words that lies across the boundary of a factor, or in
a block that is new as a whole, may still occur earlier elsewhere, so these windows are
looked up one by one. Factors of at least 20 words are duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.repeats import Windows, code, covered, position, repeated_anchors, signed, with_lists
from cardflow.sources.workspace import written, written_through


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _word_order(symbols: np.ndarray, core: int) -> np.ndarray:
    """A hash of the two words at each position where a core can start."""
    size = len(symbols) - core + 1
    pair = symbols[:size] * np.uint64(3) + symbols[1 : size + 1]
    return (pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)


def _word_windows(length: int) -> Windows:
    if length < 6:
        raise ValueError("length must be at least 6 words")
    return Windows(length, length - min(4, length // 2), _word_hashes, _word_order)


def _single_windows(windows: Windows):
    """Each window of the wanted blocks: its hash and where it starts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            ids, codes, starts, hashes = [], [], [np.empty(0, np.int64)], []
            for doc_id, text_code, text, wanted in zip(
                    *(batch.column(c).to_pylist() for c in ("doc_id", "code", "text", "at")), strict=True):
                symbols, flags = windows.symbols(text), None
                at = np.asarray(wanted)
                flags = covered((at - windows.reach + 1, at + 1), max(0, len(symbols) - windows.length + 1))
                found = np.flatnonzero(flags)
                starts.append(found)
                ids.extend([doc_id] * len(found))
                codes.extend([text_code] * len(found))
                hashes.extend(digest(symbols[s : s + windows.length]) for s in found.tolist())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(codes, pa.int64()),
                                   pa.array(np.concatenate(starts)), pa.array(signed(hashes))],
                                  names=["doc_id", "code", "start", "window"])

    return rows


def copied_pieces(docs: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, code, start, end, from_doc, from_start): pieces of documents that occur earlier.

    Together they cover exactly the windows of ``length`` words whose words also start earlier.
    """
    windows = _word_windows(length)
    found = repeated_anchors(docs, windows)
    place = F.struct("doc_id", "place")
    blocks = written(found.groupBy("core", "context").agg(F.min(place).alias("source")), "reference-blocks")

    # Blocks that occur earlier as a whole.
    at, source_at = position(F.col("place")), position(F.col("source.place"))
    start = F.greatest(at - (windows.reach - 1), F.lit(0))
    whole = found.join(blocks.select("context", "source"), "context").where(
        ~place.eqNullSafe(F.col("source")) & (F.col("source") < place)).select(
        "doc_id", code(F.col("place")).alias("code"), start.alias("start"), (at + length).alias("end"),
        F.col("source.doc_id").alias("from_doc"), (source_at - at + start).alias("from_start"))

    # Windows of blocks that are new as a whole, if another block shares their core.
    several = blocks.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("core")
    wanted = (blocks.join(several, "core").select("source.*")
              .groupBy("doc_id", code(F.col("place")).alias("code")).agg(F.collect_set(at).alias("at")))
    single = with_lists(docs, wanted, "inner").mapInArrow(
        _single_windows(windows), "doc_id long, code long, start long, window long")

    def copied(single: DataFrame) -> DataFrame:
        spot = F.struct("doc_id", "start")
        firsts = single.groupBy("window").agg(F.min(spot).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
        return single.join(firsts, "window").where(F.col("first") < spot).select(
            "doc_id", "code", "start", (F.col("start") + length).alias("end"),
            F.col("first.doc_id").alias("from_doc"), F.col("first.start").alias("from_start"))

    return whole.unionByName(written_through(single, "boundary-windows", copied, "boundary-pieces"))


def _factors(pieces: list[dict], size: int) -> list[tuple]:
    """Pieces in order of their start, each joined to the factor before it while the source continues."""
    factors: list[list] = []
    for p in pieces:
        end = min(p["end"], size)
        if factors:
            last = factors[-1]
            same = last[2] == p["from_doc"] and last[3] - last[0] == p["from_start"] - p["start"]
            if same and p["start"] <= last[1]:
                last[1] = max(last[1], end)
                continue
            if end <= last[1]:
                continue
        factors.append([p["start"], end, p["from_doc"], p["from_start"]])
    return [tuple(f) for f in factors]


def remove_copied(docs: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, factors) for every row of ``docs``.

    Words are maximal runs of characters other than ASCII white space; a null text has none. A word is
    removed if a window of ``length`` words that holds it also starts earlier: in a document with a
    smaller id, or further up in the same one, judged on the texts as given. ``kept`` has the remaining
    words, joined by single spaces. ``factors`` lists the copied stretches (start, end, from_doc,
    from_start, in words); they may overlap. Rows without an id count as first; rows that repeat an
    id and a text are one document. Other columns of ``docs`` are ignored.
    """

    @F.pandas_udf("n_words long, n_removed long, kept string, "
                  "factors array<struct<start: long, end: long, from_doc: long, from_start: long>>")
    def parse(texts: pd.Series, pieces: pd.Series) -> pd.DataFrame:
        rows = []
        for text, copied in zip(texts, pieces, strict=True):
            words = text.split()
            factors = _factors(list(copied), len(words)) if copied is not None else []
            if factors:
                spans = np.array([f[:2] for f in factors])
                gone = covered((spans[:, 0], spans[:, 1]), len(words))
                words_left = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
            else:
                words_left = words
            rows.append((len(words), len(words) - len(words_left), b" ".join(words_left).decode(errors="replace"),
                         [dict(zip(("start", "end", "from_doc", "from_start"), f, strict=True)) for f in factors]))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept", "factors"])

    lists = copied_pieces(docs, length).groupBy("doc_id", "code").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "from_doc", "from_start"))).alias("pieces"))
    return with_lists(docs, lists, "left").select("doc_id", parse("text", "pieces").alias("parsed")).select("doc_id", "parsed.*")
