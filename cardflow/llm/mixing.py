"""Mixing sources to target weights by balanced sampling with the cube method.

Every source has a target number of words. A document of a source is wanted
``target / source size`` times, a whole number of times plus a fraction. The whole part
is taken; the cube method rounds the fractions to 0 or 1 so that, source by source, both
the words and the documents taken keep their expected totals.

The flight phase moves three fractions at a time along the direction that changes neither
total, until one of them reaches 0 or 1, and draws the next. It runs in blocks of one
source, which leave at most two fractions each; these meet in new blocks. Of each source
at most two remain in the end, and the landing phase rounds them to the nearest total.
"""

from __future__ import annotations

import random
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.sources.workspace import written

WEIGHTS = (3.0, 1.0, 2.0)
BLOCK = 4096
EDGE = 1e-9


def targets(sizes: list[float], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Targets that divide ``share`` of all sizes by weight, none above ``most`` times its own size.

    What a source cannot take is shared by weight among the others, until none is above its limit.
    """
    found, left, amount = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while left:
        unit = amount / sum(weights[i] for i in left)
        full = {i for i in left if unit * weights[i] > most * sizes[i]}
        for i in full or left:
            found[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        amount -= sum(found[i] for i in full)
        left -= full
    return found


def balance(parts: list[float], sizes: list[float], counts: list[float], seed: int, land: bool) -> list[float]:
    """Round ``parts``, each between 0 and 1, keeping the sums of parts * sizes and parts * counts.

    At most two parts stay between 0 and 1, and none if ``land``.
    """
    parts, rnd = list(parts), random.Random(seed)
    queue = [i for i, p in enumerate(parts) if EDGE < p < 1 - EDGE]
    rnd.shuffle(queue)
    active: list[int] = []
    while len(active) + len(queue) >= 3:
        while len(active) < 3:
            active.append(queue.pop())
        (a, b, c), (p, q, r) = ([v[i] for i in active] for v in (sizes, counts))
        move = [b * r - c * q, c * p - a * r, a * q - b * p]
        if not any(move):  # equal sizes: any exchange between two of them keeps both sums
            move = [q, -p, 0.0]
        up = min((((1 - parts[i]) if m > 0 else -parts[i]) / m for i, m in zip(active, move, strict=True) if m), default=0.0)
        down = min(((parts[i] if m > 0 else parts[i] - 1) / m for i, m in zip(active, move, strict=True) if m), default=0.0)
        step = up if rnd.random() * (up + down) < down else -down
        for i, m in zip(active, move, strict=True):
            parts[i] += step * m
        active = [i for i in active if EDGE < parts[i] < 1 - EDGE]
    rest = active + queue
    if land and rest:
        total = sum(parts[i] * sizes[i] for i in rest)
        choices = [[k >> j & 1 for j in range(len(rest))] for k in range(1 << len(rest))]
        best = min(choices, key=lambda c: abs(total - sum(x * sizes[i] for x, i in zip(c, rest, strict=True))))
        for i, x in zip(rest, best, strict=True):
            parts[i] = float(x)
    return [float(round(p)) if i not in rest or land else p for i, p in enumerate(parts)]


def _fly(land: bool, seed: int):
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["mixed", "doc_id", "size", "rows"], kind="stable")
        weight = rows["size"].to_numpy(float) * rows["rows"].to_numpy(float)
        first = int(rows["mixed"].iloc[0]) ^ seed
        rows["part"] = balance(rows["part"].tolist(), weight.tolist(), rows["rows"].astype(float).tolist(), first, land)
        return rows

    return block


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every row of ``docs``.

    ``size`` counts the words of the text (null: 0). The sources, in code-point order with null last,
    take ``weights`` in turn. ``copies`` says how often the mix takes the document and ``taken`` is that
    many times its size. Rows that agree in id, source and size are taken or left together, so the
    result depends only on the rows and the seed. Sources without words have target 0. The number of
    sources, not of documents, decides what the driver holds.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = written(docs.select("doc_id", "source", words.alias("size")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    sources.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    goals = targets([r["size"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))], share, most)
    plan = spark.createDataFrame(
        [(i, r.source, r["size"], float(g), g / r["size"] if r["size"] else 0.0, r["rows"])
         for i, (r, g) in enumerate(zip(sources, goals, strict=True))],
        "stratum int, source string, source_size long, target double, wanted double, total long")

    units = (sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")).alias("u")
             .join(plan.alias("p"), F.col("u.source").eqNullSafe(F.col("p.source")))
             .select("stratum", "doc_id", "size", "rows", F.xxhash64("doc_id", "size", F.lit(seed)).alias("mixed"),
                     F.floor("wanted").alias("whole"), (F.col("wanted") - F.floor("wanted")).alias("part"), "total"))
    schema = "stratum int, doc_id long, size long, rows long, mixed long, whole long, part double, total long"
    most_rows, decided = max((r["rows"] for r in sources), default=0), None
    while True:
        blocks = F.ceil(F.col("total") / BLOCK)
        last = most_rows <= BLOCK
        moved = written(units.groupBy("stratum", F.pmod(F.shiftright("mixed", 8), blocks).alias("block"))
                        .applyInPandas(_fly(last, seed), schema), "mix-flight")
        settled = moved.where("part IN (0, 1)")
        decided = settled if decided is None else decided.unionByName(settled)
        if last:
            break
        units = moved.where("part NOT IN (0, 1)").withColumn("total", 2 * blocks)
        most_rows = 2 * ceil(most_rows / BLOCK)

    copies = decided.select("stratum", "doc_id", "size", (F.col("whole") + F.col("part")).cast("long").alias("copies"))
    s, p, c = sizes.alias("s"), plan.alias("p"), copies.alias("c")
    same = (F.col("s.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("s.size") == F.col("c.size"))
            & (F.col("p.stratum") == F.col("c.stratum")))
    return s.join(p, F.col("s.source").eqNullSafe(F.col("p.source"))).join(c, same).select(
        "s.doc_id", "s.source", "s.size", "source_size", "target", "copies", (F.col("copies") * F.col("s.size")).alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents that the mix takes, with the columns of ``docs`` and ``copies``, how often each counts."""
    chosen = mix(docs, **settings).where("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
    d, c = docs.alias("d"), chosen.alias("c")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & F.col("d.source").eqNullSafe(F.col("c.source"))
    columns = [F.col(f"d.`{x}`") for x in docs.columns if x.lower() != "copies"]
    return d.join(c, same).select(*columns, F.col("c.copies").alias("copies"))
