"""A hash-tree manifest of the documents: each one can be checked against a single root.

Every language has a binary tree over its documents in order of their ids, and
the trees' tops are the leaves of one last tree. Trees are cut into superblocks of
``2 ** LEVELS`` nodes. On the way up a superblock is reduced to one node, which is
a leaf of the next storey. On the way down each superblock meets the neighbours
that its node needs further up, and finishes the proofs of its own nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesight.llm.tables import Workspace, running_start

#: Levels of a tree within a superblock.
LEVELS = 10
NODES = "tree string, position long, size long, node string"
PATHS = "tree string, position long, path array<string>"
#: Columns of a document that its leaf vouches for.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """The hash of a document's fields, each with its length in bytes; ``changed`` replaces some of them."""
    values = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def reduced(nodes: list[str], size: int) -> list[list[str]]:
    """A superblock's nodes and the levels above them, the last of which is one node.

    ``size`` is the number of nodes in the whole tree: only a superblock that
    holds them all may end before its last level.
    """
    rows = [nodes]
    while len(rows[-1]) > 1 or (size > 1 << LEVELS and len(rows) <= LEVELS):
        rows.append([digest(rows[-1][i : i + 2]) for i in range(0, len(rows[-1]), 2)])
    return rows


def siblings(rows: list[list[str]], at: int) -> list[str]:
    """What a node is hashed with on each level: ``L`` or ``R`` for its side and the neighbour, or nothing."""
    found = []
    for row in rows[:-1]:
        other = at ^ 1
        found.append(("R" if other > at else "L") + row[other] if other < len(row) else "")
        at >>= 1
    return found


def folded(node: str, path: Iterable[str]) -> str:
    """The node that ``node`` leads to along a path of siblings."""
    for sibling in path:
        node = digest([sibling[1:], node] if sibling.startswith("L") else [node, sibling[1:]])
    return node


def superblock() -> Column:
    return F.shiftright("position", LEVELS).alias("superblock")


def storeys(work: Workspace, nodes: DataFrame, name: str) -> list[DataFrame]:
    """The nodes of some trees, then those above the superblocks, and so on until each tree has one."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        first = block.iloc[0]
        node = reduced(list(block["node"]), first["size"])[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] >> LEVELS], "size": [-(-first["size"] >> LEVELS)], "node": [node]})

    found, largest = [nodes], 2
    while largest > 1:
        above = found[-1].select("tree", "position", "size", "node").groupBy("tree", superblock()).applyInPandas(top, NODES)
        found.append(work.save(above, f"{name}{len(found)}"))
        largest = found[-1].agg(F.max("size")).first()[0] or 0
    return found


def paths(storey: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings of each node up to the root, from those of the nodes above the superblocks."""

    def extend(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        rows, rest = reduced(list(block["node"]), block["size"].iloc[0]), list(outer["path"].iloc[0])
        return pd.DataFrame({"tree": block["tree"], "position": block["position"], "path": [siblings(rows, i) + rest for i in range(len(block))]})

    blocks = storey.select("tree", "position", "size", "node").groupBy("tree", superblock())
    return blocks.cogroup(above.groupBy("tree", "position")).applyInPandas(extend, PATHS)


def positions(work: Workspace, nodes: DataFrame, name: str, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree`` and its ``size``."""
    placed = running_start(work, nodes, name, ["tree"], order, F.lit(1).cast("long")).withColumnRenamed("start", "position")
    return placed.join(nodes.groupBy("tree").agg(F.count("*").alias("size")), "tree")


def merkle_proofs(work: Workspace, leaves: DataFrame, with_proofs: bool = False) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``leaves``.

    ``leaves`` has ``doc_id``, ``lang``, ``leaf`` (see ``leaf_digest``) and
    ``received``, the leaf of the copy under test. ``folded_root`` is the root that
    the copy leads to, and ``verified`` says whether that is ``root``.
    ``with_proofs`` adds ``proof``, the siblings from leaf to root with their side.

    A null language has a tree of its own, which comes first. Rows that share a
    ``doc_id`` are ordered by leaf, null ids first. Other columns are ignored. Without rows there
    is no root and the result is empty.
    """
    # Null languages come first and stay apart from empty ones.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    rows = work.save(leaves.select(tree.alias("tree"), F.col("doc_id").cast("string").alias("id"), F.col("doc_id").cast("long").alias("doc_id"), "leaf", "received"), "leaves")
    nodes = work.save(positions(work, rows, "ordered", ["doc_id", "leaf"]).withColumn("node", F.col("leaf")), "nodes")
    trees = storeys(work, nodes, "storey")

    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "node")
    tops = work.save(positions(work, tops, "languages", ["language"]), "tops")
    forest = storeys(work, tops, "forest")
    root = forest[-1].select("node").first()
    above = forest[-1].select("tree", "position", F.array().cast("array<string>").alias("path"))
    for storey in reversed(forest[:-1]):
        above = paths(storey, above)
    above = above.join(tops.select("position", "language"), "position").select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("position"), "path")
    for storey in reversed(trees[1:-1]):
        above = paths(storey, above)
    above = above.join(trees[-1].select("tree", F.col("node").alias("subroot")), "tree")

    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        inner, rest = reduced(list(block["leaf"]), block["size"].iloc[0]), list(outer["path"].iloc[0])
        further = "".join(s[1:] for s in rest)
        roots: dict[str, str] = {}  # intact copies all lead to the superblock's node
        found = []
        for i, received in enumerate(block["received"]):
            path = siblings(inner, i)
            node = folded(received, path)
            if node not in roots:
                roots[node] = folded(node, rest)
            found.append((digest([*(s[1:] for s in path), further]), roots[node], path + rest if with_proofs else None))
        proof, ends, path = zip(*found)
        return pd.DataFrame({"id": block["id"], "leaf": block["leaf"], "subroot": outer["subroot"].iloc[0], "proof_sha256": proof, "folded_root": ends, "proof": path})

    blocks = nodes.select("tree", "position", "size", "id", "leaf", "received").groupBy("tree", superblock())
    proved = blocks.cogroup(above.groupBy("tree", "position")).applyInPandas(prove, "id string, leaf string, subroot string, proof_sha256 string, folded_root string, proof array<string>")
    root = F.lit(root["node"] if root else None).cast("string")
    columns = [F.col("id").cast("long").alias("doc_id"), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")]
    return proved.select(*columns, *["proof"] * with_proofs)
