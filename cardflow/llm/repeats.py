"""Finding repeated windows of text with few rows.

A corpus has as many windows (400 bytes, 20 words) as it has symbols, too many to
shuffle. Here a window is represented by its anchor: of the ``reach`` positions in
it where a shorter core fits, the one whose symbols hash lowest. Equal windows have
equal anchors at equal offsets, so two equal windows lie round two anchors with equal
cores, and anchors whose core occurs once can be dropped at once.

Round each remaining anchor lies its context, the union of all windows that hold its
core, cut at the ends of the text. Equal contexts hold equal windows, so one copy of
each is enough to examine.

A place is a position and a code of its text in one number, ordered by position. It tells
rows apart that share a ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.sources.workspace import written_through

CODE_BITS = 31


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` symbols whose cores of ``length - reach + 1`` symbols can be anchors."""

    length: int
    reach: int
    #: The symbols of a UTF-8 text, as an array of bytes or of word hashes.
    symbols: Callable[[bytes], np.ndarray]
    #: For symbols and a core's length, a 32-bit number for each position at which a core can start.
    order: Callable[[np.ndarray, int], np.ndarray]

    @property
    def core(self) -> int:
        return self.length - self.reach + 1

    def context(self, symbols: np.ndarray, at: int) -> tuple[int, int]:
        return max(0, at - self.reach + 1), min(len(symbols), at + self.length)


def signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def anchors(order: np.ndarray, reach: int) -> np.ndarray:
    """Positions holding the first smallest value of any ``reach`` consecutive ones."""
    if len(order) < reach:
        return np.empty(0, np.int64)
    least = order.astype(np.uint64) << np.uint64(32) | np.arange(len(order), dtype=np.uint64)
    size = 1
    while size < reach:
        step = min(size, reach - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return at[np.concatenate(([True], at[1:] != at[:-1]))]


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, code, text as bytes); a null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    code = F.xxhash64(text).bitwiseAND(F.lit((1 << CODE_BITS) - 1))
    return docs.select(F.col("doc_id").cast("long"), code.alias("code"), text.cast("binary").alias("text"))


def position(place: Column) -> Column:
    return F.shiftright(place, CODE_BITS)


def code(place: Column) -> Column:
    return place.bitwiseAND(F.lit((1 << CODE_BITS) - 1))


def _anchor_rows(windows: Windows):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            ids, places, cores, contexts = [], [np.empty(0, np.int64)], [], []
            for doc_id, text_code, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                symbols = windows.symbols(text)
                if len(symbols) < windows.length:
                    continue
                found = anchors(windows.order(symbols, windows.core), windows.reach)
                ids.extend([doc_id] * len(found))
                places.append(found << CODE_BITS | text_code)
                for at in found.tolist():
                    start, end = windows.context(symbols, at)
                    cores.append(digest(symbols[at : at + windows.core]))
                    contexts.append(digest(symbols[start:end], at - start))
            yield pa.record_batch([pa.array(ids, pa.int64()), np.concatenate(places), signed(cores), signed(contexts)],
                                  names=["doc_id", "place", "core", "context"])

    return rows


def repeated_anchors(docs: DataFrame, windows: Windows) -> DataFrame:
    """(doc_id, place, core, context) of every anchor whose core occurs at least twice in ``docs``."""

    def repeated(found: DataFrame) -> DataFrame:
        shared = found.groupBy("core").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("core")
        return found.join(shared, "core").select("doc_id", "place", "core", "context")

    found = texts(docs).mapInArrow(_anchor_rows(windows), "doc_id long, place long, core long, context long")
    return written_through(found, "anchors", repeated, "repeated-anchors")


def with_lists(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """``texts(docs)`` joined with ``lists``, which has one row for each (doc_id, code)."""
    a, b = texts(docs).alias("a"), lists.alias("b")
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.code") == F.col("b.code"))
    return a.join(b, same, how).select("a.*", *[f"b.{c}" for c in lists.columns if c not in ("doc_id", "code")])


def covered(spans: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in one of the spans (starts, ends)."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, np.clip(spans[0], 0, size), 1)
    np.add.at(depth, np.clip(spans[1], 0, size), -1)
    return np.cumsum(depth[:-1]) > 0
