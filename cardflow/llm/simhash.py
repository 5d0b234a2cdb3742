"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint takes, bit by bit, the majority over the hashes of its
word shingles, so similar texts differ in few bits. Documents whose fingerprints
differ in at most ``max_bits`` bits are linked, and linked documents form groups.

The links are found without comparing all fingerprints. Each fingerprint is
embedded as the number of one bits in each of its 32 two-bit segments. The
Manhattan distance between two embeddings never exceeds the number of differing
bits, so only fingerprints close in the embedding need an exact comparison. Close
ones are found with a grid: the segments are dealt to ``blocks`` blocks, a
distance of ``max_bits`` touches at most that many blocks, and so two close
fingerprints share a cell of the grid that leaves those blocks out. More blocks
mean more rows and fewer chance meetings in a cell: with 8, two unrelated
fingerprints meet in a given cell about once in seven million times. The result
does not depend on their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.operators.graph import connected_components
from cardflow.sources.workspace import written

SEED = 42
LOW_BITS = 0x5555555555555555
SEGMENTS = 32
#: Cells with more fingerprints than this are searched instead of paired off.
PAIRED = 64
#: Most fingerprints of one cell that meet in one task, about; larger cells are split.
TOGETHER = 8192


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``; a null text counts as one without words."""

    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", fingerprints(F.col("text").cast("binary")).alias("fingerprint"))


def _embedding(bits: Column) -> Column:
    """One-bit counts of the two-bit segments, each written as that many ones (00, 01 or 11).

    In this form the Manhattan distance of two embeddings is the number of bits in which they differ.
    """
    upper = F.shiftrightunsigned(bits, 1)
    some = bits.bitwiseOR(upper).bitwiseAND(F.lit(LOW_BITS))
    both = bits.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _grid_masks(max_bits: int, blocks: int) -> list[int]:
    """For each choice of the blocks that two close embeddings share, the bits of these blocks."""
    if not max_bits < blocks <= SEGMENTS:
        raise ValueError(f"blocks must be above max_bits and at most {SEGMENTS}")
    block = [sum(3 << 2 * s for s in range(SEGMENTS) if s * blocks // SEGMENTS == b) for b in range(blocks)]
    return [_signed(sum(chosen)) for chosen in combinations(block, blocks - max_bits)]


def _close(a: str, b: str, max_bits: int) -> Column:
    """The embeddings' Manhattan distance as a cheap bound, then the exact number of differing bits."""
    bound = F.bit_count(_embedding(F.col(a)).bitwiseXOR(_embedding(F.col(b)))) <= max_bits
    return bound & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits)


def _tree_links(max_bits: int):
    """Links that connect whatever is connected within one cell, at most one for each fingerprint."""

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        left = np.unique(cell["fingerprint"].to_numpy()).view(np.uint64)
        links = []
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                at = reached.pop()
                near = np.bitwise_count(left ^ at) <= max_bits
                found, left = left[near], left[~near]
                links.extend((at, x) for x in found)
                reached.extend(found)
        return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return search


def shared_cells(fingerprints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """(grid, cell, fingerprint, size) of the cells that hold several distinct fingerprints.

    Each fingerprint has a cell in every grid, far more rows than Spark expects of so small a table. So the
    number of tasks is given, and no side of the join is sent whole to every executor.
    """
    masks = F.array(*[F.struct(F.lit(k).alias("grid"), F.lit(m).alias("mask"))
                      for k, m in enumerate(_grid_masks(max_bits, blocks))])
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = (fingerprints.select("fingerprint").repartition(tasks, "fingerprint").distinct()
             .select("fingerprint", F.inline(masks))
             .select("grid", _embedding(F.col("fingerprint")).bitwiseAND(F.col("mask")).alias("cell"), "fingerprint"))
    sizes = cells.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return cells.join(sizes.hint("merge"), ["grid", "cell"])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4, blocks: int = 8) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``max_bits`` bits.

    Every link joins two fingerprints within the distance. In crowded cells some such pairs are
    left out, but only between fingerprints that other links connect.
    """
    shared = written(shared_cells(fingerprints, max_bits, blocks), "simhash-cells")

    few = shared.where(F.col("size") <= PAIRED).select("grid", "cell", "fingerprint")
    pairs = (few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b").hint("merge"), ["grid", "cell"])
             .where((F.col("a") < F.col("b")) & _close("a", "b", max_bits)).select("a", "b"))

    many = shared.where(F.col("size") > PAIRED)
    parts = F.ceil(F.col("size") * 2 / TOGETHER).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    tasks = many.withColumn("parts", parts).withColumn("part", part).select(
        "grid", "cell", "fingerprint", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    trees = (tasks.groupBy("grid", "cell", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
             .applyInPandas(_tree_links(max_bits), "a long, b long"))
    return pairs.unionByName(trees).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, blocks: int = 8) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among the documents reachable over links of at most
    ``max_bits`` differing bits, the document itself included. Texts without words (null, empty,
    only whitespace) have fingerprint 0 and are linked like any other. Repeated rows stay repeated.
    Other columns of ``docs`` are ignored. A null ``doc_id`` is never a component id unless its whole
    group has none.
    """
    prints = written(with_fingerprint(docs, shingle), "simhash-fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reach = connected_components(fingerprint_links(prints, max_bits, blocks), "a", "b")
    grouped = first.join(reach, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: that with the smallest id.

    Rows without a ``doc_id`` belong to no group and stay. Of rows repeating an id, one stays.
    """
    stay = near_duplicates(docs, shingle, max_bits).where("doc_id = component_id").select("doc_id")
    return docs.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).unionByName(
        docs.where("doc_id IS NULL"))
