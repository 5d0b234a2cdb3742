"""A Merkle manifest of a corpus: one digest vouches for every document.

Every document is a leaf. In each source the leaves, by ``doc_id``, are hashed in runs of 16
to parents, and these again, until one subroot is left; the subroots, by source, lead in the
same way to the root. A later copy of the corpus is checked document by document: from its
digest and the digests beside its path, the root must come out as before.

A parent hashes its children one after the other, and a copy of the hash state from before
each child is kept. To replace a child, the state of its slot is resumed with the
replacement and the siblings to its right; what lies to its left isn't hashed again.

Levels are grouped by Spark, each a sixteenth of the one below. A source's leaves are
numbered by a range sort over all tasks, so a source of any size takes no task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.sources.workspace import written

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left string, right string>>"


@dataclass(frozen=True)
class Manifest:
    """``leaves``: doc_id, source, copy, tree, place, leaf; ``runs``: tree, run, children, subroot and the ``path`` from the run to the root."""
    leaves: DataFrame
    runs: DataFrame
    root: str


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row's fields, each with its length before it, so that no two rows share an input."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, fields)).cast("binary"), 256)


def _hash(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, "").cast("binary"), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree by ``order``, from 0, and how many ``levels`` the tree has."""
    ranked = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranked = written(ranked.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    # One row for each task and tree in it: how many rows of the tree lie in earlier tasks.
    part = F.shiftright("at", 33)
    parts = ranked.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("rows").over(Window.partitionBy("tree"))
    parts = parts.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        # Hexadecimal digits of the last place: the levels of 16 that lead to one node.
        F.when(total == 1, 0).otherwise(F.length(F.hex(total - 1))).alias("levels"))
    return ranked.withColumn("part", part).join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop(
        "part", "at", "shift")


def _raised(nodes: DataFrame) -> list[DataFrame]:
    """The runs of every level above ``nodes`` (tree, place, levels, digest), up to one node for each tree."""
    floors: list[DataFrame] = []
    while not floors or floors[-1].where("levels > 0").take(1):
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])
        runs = nodes.groupBy("tree", F.shiftright("place", 4).alias("run")).agg(F.first("levels").alias("left"), children.alias("children"))
        # A tree that has one node already keeps it as it is.
        floors.append(written(runs.select(
            "tree", F.col("run").alias("place"), "children", (F.col("left") > 0).alias("hashed"),
            F.greatest(F.col("left") - 1, F.lit(0)).alias("levels"),
            F.when(F.col("left") > 0, _hash(F.col("children"))).otherwise(F.col("children")[0]).alias("digest")), "manifest-level"))
        nodes = floors[-1]
    return floors


def _node_paths(runs: DataFrame) -> DataFrame:
    """(tree, place, path) of every child of ``runs``: its siblings, then the path of its parent."""
    nodes = runs.select("tree", "place", "path", "hashed", "children", F.posexplode("children").alias("slot", "child"))
    left = F.array_join(F.slice("children", 1, F.col("slot")), "")
    right = F.array_join(F.slice("children", F.col("slot") + 2, RUN), "")
    longer = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), F.col("path"))
    return nodes.select("tree", (F.col("place") * RUN + F.col("slot")).alias("place"),
                        F.when(F.col("hashed"), longer).otherwise(F.col("path")).alias("path"))


def _with_paths(floors: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest runs with the siblings on their way to the root; ``tops`` has the ``path`` of each tree's top."""
    runs = floors[-1].join(tops, "tree")
    for lower in reversed(floors[:-1]):
        runs = lower.join(_node_paths(runs), ["tree", "place"])
    return runs


def _copy(digest: str) -> Column:
    """Which of the rows with one id and source a row is, by their digests."""
    return F.row_number().over(Window.partitionBy("doc_id", "source").orderBy(digest))


def build(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """The manifest of ``docs``, which has ``doc_id``, ``source`` and the other ``fields``.

    A null field differs from an empty one. Rows that share an id are leaves of their own, ordered by their
    digests. An empty table has the digest of nothing as its root.
    """
    # Null, the first source, sorts before every text that starts with a mark.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = _numbered(docs.select("doc_id", "source", tree.alias("tree"), leaf_digest(fields).alias("digest")), ["doc_id", "digest"])
    floors = _raised(leaves)
    subroots = _numbered(floors[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"])
    upper = _raised(subroots)
    root = upper[-1].select("digest").first()

    ways = _node_paths(_with_paths(upper, upper[-1].select("tree", F.array().cast(PATH).alias("path"))))
    tops = written(subroots.join(ways, ["tree", "place"]).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "path"),
                   "manifest-subroots")
    runs = _with_paths(floors, tops.drop("subroot")).join(tops.drop("path"), "tree")
    return Manifest(
        leaves.select("doc_id", "source", _copy("digest").alias("copy"), "tree", "place", F.col("digest").alias("leaf")),
        runs.select("tree", F.col("place").alias("run"), "children", "hashed", "subroot", "path"),
        root["digest"] if root else sha256().hexdigest())


def verify(manifest: Manifest, docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Whether each document of the manifest stands unchanged in ``docs``, a later copy of the corpus.

    Columns: doc_id, source; ``leaf``, ``subroot`` and ``root`` of the manifest; ``proof_sha256``, the digest of the
    siblings on the way to the root; ``folded_root``, the root with the document as it is in ``docs``; ``verified``.
    A document that is gone has no folded root and isn't verified. Of rows that share an id and source, the
    n-th by digest is compared with the n-th.
    """
    offered = docs.select("doc_id", "source", leaf_digest(fields).alias("offered"))
    o, known = offered.withColumn("copy", _copy("offered")).alias("o"), manifest.leaves.alias("k")
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ("doc_id", "source", "copy")]
    offer = F.struct((F.col("place") % RUN).cast("int").alias("slot"), "k.doc_id", "k.source", "leaf", "offered")
    offers = known.join(o, same, "left").groupBy("tree", F.shiftright("place", 4).alias("run")).agg(F.collect_list(offer).alias("offers"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, leaf string, subroot string, proof_sha256 string, folded_root string"
    folded = manifest.runs.join(offers, ["tree", "run"]).drop("tree", "run").mapInPandas(_fold, schema)
    return folded.withColumn("root", F.lit(manifest.root)).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def _resumed(state, child: str, right: bytes) -> str:
    """A parent's digest with ``child`` in the slot that ``state`` was kept for."""
    state = state.copy()
    state.update(child.encode() + right)
    return state.hexdigest()


def _fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each offered leaf of a run, the digest of its siblings up to the root, and the root that it leads to."""
    for frame in frames:
        found = []
        for run in frame.itertuples(index=False):
            # The states that this run's ancestors keep for the slot it is in, and those it keeps itself.
            above = [(sha256(step["left"].encode()), step["right"].encode()) for step in run.path]
            beyond = "".join(step["left"] + step["right"] for step in run.path).encode()
            states = [sha256()]
            for child in run.children:
                states.append(states[-1].copy())
                states[-1].update(child.encode())
            for offer in run.offers:
                slot, digest = offer["slot"], offer["offered"]
                right = "".join(run.children[slot + 1:]).encode()
                siblings = sha256("".join(run.children[:slot]).encode() + right + beyond).hexdigest()
                if digest is not None:
                    for state, rest in [(states[slot], right)] * run.hashed + above:
                        digest = _resumed(state, digest, rest)
                found.append((offer["doc_id"], offer["source"], offer["leaf"], run.subroot, siblings, digest))
        yield pd.DataFrame(found, columns=["doc_id", "source", "leaf", "subroot", "proof_sha256", "folded_root"])
