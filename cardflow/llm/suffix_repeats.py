"""Removing byte strings that repeat anywhere in a corpus, by distributed prefix doubling.

Prefix doubling ranks suffixes by a short prefix, then ranks pairs of ranks at growing
offsets until a suffix is unique or its compared prefix is long enough. Only equality
matters here, so a rank is a hash, and Spark groups equal pairs where a suffix array
would sort them.

Ranks for every byte would take many times the corpus's size, so the rounds rank the
suffixes at anchors (see ``repeats``) and let the compared string grow on both sides:
first the core of 145 bytes, then its whole context. A context that occurs twice is
settled for all the windows in it, and a core that occurs once is dropped.

What stays undecided are different contexts of one core, mostly from near copies. They
meet in one task, which ranks groups of neighbouring windows and splits only groups that
are neither unique nor repeated as a whole. A core with too many contexts for one task
goes through the same rounds as joins.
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
from cardflow.sources.workspace import written

#: Most contexts of one core that meet in one task, each of up to 655 bytes.
TOGETHER = 8192
#: Sizes of the window groups that a task ranks, one round each.
SIZES = (64, 16, 4, 1)
#: The same for the rounds that run as joins: groups of this many windows, then single ones.
GROUP = 16


def _bytes_order(symbols: np.ndarray, core: int) -> np.ndarray:
    """A hash of the eight bytes at each position where a core can start."""
    eight = np.ndarray((len(symbols) - core + 1,), "<u8", symbols, strides=(1,))
    return (eight * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)


def _byte_windows(length: int) -> Windows:
    if length < 24:
        raise ValueError("length must be at least 24 bytes")
    return Windows(length, min(256, length - 15), lambda text: np.frombuffer(text, np.uint8), _bytes_order)


def _contexts(windows: Windows):
    """One row for each wanted context: its bytes and how many of them precede the anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted in zip(*(batch.column(c).to_pylist() for c in ("text", "wanted")), strict=True):
                symbols = np.frombuffer(text, np.uint8)
                for w in wanted:
                    at = w.pop("at")
                    start, end = windows.context(symbols, at)
                    rows.append(w | {"before": at - start, "bytes": text[start:end]})
            yield pa.RecordBatch.from_pylist(rows, schema=_PIECE)

    return cut


_PIECE = pa.schema([("core", pa.int64()), ("kinds", pa.int64()), ("context", pa.int64()), ("times", pa.int64()),
                    ("before", pa.int32()), ("bytes", pa.binary())])


def _rank(windows: Windows, data: bytes, before: int, first: int, size: int) -> tuple[int, int, int, int] | None:
    """(low, high, shared, spanned) of the ``size`` windows of a context from ``first`` on; None if it has none of them.

    ``low`` and ``high`` are the first and last window start, relative to the anchor; ``shared`` and
    ``spanned`` rank the bytes that all these windows have in common and those that they cover.
    """
    end = min(first + size - 1, 0)
    low, high = max(first, -before), min(end, len(data) - before - windows.length)
    if low > high:
        return None
    digest = xxhash.xxh3_64_intdigest
    return (low, high, digest(data[before + end : before + first + windows.length], first + windows.reach),
            digest(data[before + low : before + high + windows.length], low - first))


def _repeated_windows(windows: Windows, contexts: list[dict]) -> Iterator[tuple[int, int, int]]:
    """(context, low, high) of the windows that occur twice among all the contexts of one core."""
    undecided, width = [(c, 1 - windows.reach, c["times"]) for c in contexts], windows.reach
    for size in SIZES:
        ranked: dict[int, dict[int, list]] = {}
        for context, start, times in undecided:
            for first in range(start, min(start + width, 1), size):
                rank = _rank(windows, context["bytes"], context["before"], first, size)
                if rank:
                    low, high, shared, spanned = rank
                    ranked.setdefault(shared, {}).setdefault(spanned, []).append((context, first, times, low, high))
        undecided, width = [], size
        for kinds in ranked.values():
            totals = [sum(times for _, _, times, _, _ in alike) for alike in kinds.values()]
            for alike, total in zip(kinds.values(), totals, strict=True):
                if total > 1:
                    yield from ((c["context"], low, high) for c, _, times, low, high in alike if times == 1)
                if len(kinds) > 1 and 1 in totals:  # one of those that span one string stands for all
                    undecided.append((*alike[0][:2], total))


def _compare_contexts(windows: Windows):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for contexts in batch.column("contexts") for row in _repeated_windows(windows, contexts.as_py())]
            context, low, high = zip(*found, strict=True) if found else ((), (), ())
            yield pa.record_batch([pa.array(context, pa.int64()), pa.array(low, pa.int32()), pa.array(high, pa.int32())],
                                  names=["context", "low", "high"])

    return compare


def _strings(windows: Windows, size: int):
    """The rank of each group of ``size`` neighbouring windows of a context (see ``_rank``)."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = ([], [], [], [], [], [])
            for context, before, data, all_times, only in zip(
                    *(batch.column(c).to_pylist() for c in ("context", "before", "bytes", "times", "groups")), strict=True):
                every = [{"first": first, "times": all_times} for first in range(1 - windows.reach, 1, GROUP)]
                for group, times in ((g["first"], g["times"]) for g in (every if only is None else only)):
                    for first in range(group, min(group + GROUP, 1), size):
                        ranks = _rank(windows, data, before, first, size)
                        if ranks:
                            for column, value in zip(columns, (context, *ranks, times), strict=True):
                                column.append(value)
            context, low, high, shared, spanned, times = columns
            yield pa.record_batch(
                [pa.array(context, pa.int64()), pa.array(low, pa.int32()), pa.array(high, pa.int32()), signed(shared),
                 signed(spanned), pa.array(times, pa.int64())], names=["context", "low", "high", "shared", "spanned", "times"])

    return rank


_RANKED = "context long, low int, high int, shared long, spanned long, times long"


def _settled_by_joins(pieces: DataFrame, windows: Windows) -> DataFrame:
    """(context, low, high) as from ``_repeated_windows``, for cores with any number of contexts."""
    groups = written(pieces.withColumn("groups", F.lit(None).cast("array<struct<first:int,times:long>>")).mapInArrow(
        _strings(windows, GROUP), _RANKED), "window-groups")
    # Of groups that span one string, the first stands for all, with their total.
    kinds = written(groups.groupBy("shared", "spanned").agg(
        F.sum("times").alias("total"), F.min("context").alias("context"), F.min("low").alias("low")), "group-kinds")
    split = kinds.groupBy("shared").agg(F.min("total").alias("fewest"), F.count(F.lit(1)).alias("kinds"))
    split = split.where("kinds > 1 AND fewest = 1").select("shared")
    first = (F.floor((F.col("low") + windows.reach - 1) / GROUP) * GROUP - (windows.reach - 1)).cast("int")
    open_groups = kinds.join(split, "shared").groupBy("context").agg(
        F.collect_set(F.struct(first.alias("first"), F.col("total").alias("times"))).alias("groups"))
    single = written(pieces.join(open_groups, "context").mapInArrow(_strings(windows, 1), _RANKED), "single-windows")

    def repeated(ranked: DataFrame) -> DataFrame:
        twice = ranked.groupBy("shared", "spanned").agg(F.sum("times").alias("total")).where("total > 1")
        return ranked.where("times = 1").join(twice, ["shared", "spanned"]).select("context", "low", "high")

    return repeated(groups).unionByName(repeated(single))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, code, start, end) covering every ``length``-byte string that starts at two or more places."""
    windows = _byte_windows(length)
    found = repeated_anchors(docs, windows)

    contexts = written(found.groupBy("core", "context").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "place")).alias("source")), "contexts")
    cores = contexts.groupBy("core").agg(F.min("times").alias("fewest"), F.count(F.lit(1)).alias("kinds"))
    undecided = contexts.join(cores.where("kinds > 1 AND fewest = 1").select("core", "kinds"), "core")
    wanted = undecided.select("source.*", "core", "kinds", "context", "times").groupBy(
        "doc_id", code(F.col("place")).alias("code")).agg(
        F.collect_list(F.struct(position(F.col("place")).alias("at"), "core", "kinds", "context", "times")).alias("wanted"))
    pieces = written(with_lists(docs, wanted, "inner").mapInArrow(
        _contexts(windows), "core long, kinds long, context long, times long, before int, bytes binary"), "context-bytes")

    settled = contexts.where("times > 1").select(
        "context", F.lit(1 - windows.reach).alias("low"), F.lit(0).alias("high"))
    few = pieces.where(F.col("kinds") <= TOGETHER).groupBy("core").agg(
        F.collect_set(F.struct("context", "times", "before", "bytes")).alias("contexts"))
    settled = settled.unionByName(few.select("contexts").mapInArrow(
        _compare_contexts(windows), "context long, low int, high int"))
    crowded = pieces.where(F.col("kinds") > TOGETHER)
    if not crowded.isEmpty():
        settled = settled.unionByName(_settled_by_joins(crowded.dropDuplicates(["context"]), windows))
    at = position(F.col("place"))
    return found.join(settled, "context").select(
        "doc_id", code(F.col("place")).alias("code"), F.greatest(at + F.col("low"), F.lit(0)).alias("start"),
        (at + F.col("high") + length).alias("end"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, removed) for every row of ``docs``.

    Each text is taken as UTF-8 bytes, null as none. Every byte covered by a string of ``length`` bytes
    that also starts anywhere else, in the same text or another row's, is removed, judged on the texts
    as given; ``removed`` lists the maximal removed runs (start, end), ``n_spans`` is their number, and
    ``kept`` is what remains, in order. A repeated row is a copy like any other. Other columns of ``docs`` are ignored.
    """

    @F.pandas_udf("n_bytes long, n_removed long, kept binary, starts array<long>, ends array<long>")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end in zip(texts, starts, ends, strict=True):
            if start is None:
                rows.append((len(text), 0, text, [], []))
                continue
            gone = covered((np.asarray(start), np.asarray(end)), len(text))
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            rows.append((len(text), int(gone.sum()), np.frombuffer(text, np.uint8)[~gone].tobytes(), edges[::2], edges[1::2]))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "kept", "starts", "ends"])

    spans = (repeated_spans(docs, length).groupBy("doc_id", "code")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
             .select("doc_id", "code", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")))
    return with_lists(docs, spans, "left").select("doc_id", cut("text", "starts", "ends").alias("cut")).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", F.size("cut.starts").cast("long").alias("n_spans"), "cut.kept",
        F.transform(F.arrays_zip("cut.starts", "cut.ends"), lambda s: F.struct(s["starts"].alias("start"), s["ends"].alias("end"))).alias("removed"))
