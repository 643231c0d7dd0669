"""Merkle manifest: one digest for a whole dataset, and for every row a short proof that it belongs to it.

Every row is a leaf. The leaves of each group (a language, for example) form a binary tree in id order, and
the roots of these trees form the dataset's tree. Who holds the root can check any row with the digests of
its siblings, without the other rows.

1. Texts are read once, by built-in expressions, and leave only digests behind. These get their positions
   from a distributed ranking.
2. Consecutive nodes form blocks that span a fixed number of levels. Each block is reduced to one node, and the blocks' nodes
   are treated in the same way until every tree has a single one.
3. On the way down, each block meets the one row of outer nodes that its proofs share. A single function
   rebuilds the block's own levels, joins both parts of each proof, and folds the received rows up to the root.

No task holds more than one block, whatever the size of a group, and nothing passes through the driver.

Defined cases: a null value has its own mark, different from an empty one; a null group is the first tree, a null id
the first leaf; rows with equal ids are ordered by their digests; an empty table gives an empty result. Columns that
are not named take no part.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from custvalue.config import stable
from custvalue.operators.ranking import positions_within

#: Levels that one block of a tree spans; it holds two to this power nodes.
BLOCK_LEVELS = 12
#: Rows that one task of the ranking sorts.
RANKED_ROWS = 100_000

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value with its length in bytes in front, so that no two rows read alike."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def verify_rows(
    docs: DataFrame,
    received: Mapping[str, str] | None = None,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
    id_column: str = "doc_id",
    group_column: str = "lang",
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """The manifest of ``docs``, with a check of every row of a received copy against it.

    ``received`` names, for columns that may have changed on the way, the column with the value that arrived.
    Returns for every row its id, ``leaf``, ``subroot`` of its group, ``root``, ``proof``, and for the received row
    ``folded_root`` and whether it is ``verified``. A proof lists, from the leaf up, ``l`` or ``r`` with the
    digest of the sibling on that side, or ``-`` where there is none.
    """
    arrived = received or {}
    leaves = stable(
        docs.select(
            F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("-")).alias("tree"),
            F.col(id_column).alias("id"),
            row_digest([F.col(name) for name in columns]).alias("digest"),
            row_digest([F.col(arrived.get(name, name)) for name in columns]).alias("received"),
        )
    )
    placed = positions_within(leaves, "tree", ["id", "digest", "received"], "position", rows_per_bucket=RANKED_ROWS)
    # Through pandas, an integer column with nulls would lose digits.
    placed = placed.withColumn("id", F.col("id").cast("string"))
    layers = _reduced(placed, block_levels)
    checked = (
        _by_block(placed, block_levels)
        .cogroup(_outer_nodes(layers, block_levels))
        .applyInPandas(
            lambda key, nodes, outer: _finish(key[1], nodes, outer, block_levels),
            "id string, leaf string, subroot string, root string, proof string, folded_root string",
        )
    )
    id_type = docs.schema[id_column].dataType
    return checked.select(
        F.col("id").cast(id_type).alias(id_column),
        "leaf",
        "subroot",
        "root",
        "proof",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def _by_block(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.withColumn("block", F.shiftright("position", height)).groupBy("tree", "block")


def _reduced(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Layers of (tree, position, digest) above ``nodes``, ``height`` levels apart, up to one node a tree."""

    def reduce(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        top = _levels(nodes.sort_values("position"), key[1], height)[-1]
        return pd.DataFrame({"tree": key[0], "position": key[1], "digest": top})

    layers: list[DataFrame] = []
    below = nodes.select("tree", "position", "digest")
    while not layers or not below.where("position > 0").isEmpty():
        below = stable(_by_block(below, height).applyInPandas(reduce, "tree string, position long, digest string"))
        layers.append(below)
    return layers


def _outer_nodes(layers: list[DataFrame], height: int) -> GroupedData:
    """For each node of the lowest layer the proof from there to the dataset's root, grouped like its block."""
    subroots = layers[-1].select(F.lit("").alias("all"), "tree", F.col("digest").alias("subroot"))
    tops = positions_within(subroots, "all", ["tree"], "position", rows_per_bucket=RANKED_ROWS)
    dataset = tops.select(F.col("all").alias("tree"), "position", F.col("subroot").alias("digest"))
    above = _reduced(dataset, height)
    start = above[-1].select(
        "tree", "position", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root")
    )
    proofs = _descended([dataset, *above], start, height).select(F.col("tree").alias("all"), "position", "proof", "root")
    tree_tops = tops.join(proofs, ["all", "position"]).select(
        "tree", F.lit(0).cast("long").alias("position"), "proof", "subroot", "root"
    )
    return _descended(layers, tree_tops, height).withColumnRenamed("position", "block").groupBy("tree", "block")


def _descended(layers: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """``outer`` has the proofs of the highest layer's nodes; return those of the lowest."""

    def extend(key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        proofs = proofs_within(_levels(nodes, key[1], height), outer["proof"][0])
        roots = {"subroot": outer["subroot"][0], "root": outer["root"][0]}
        return pd.DataFrame({"tree": key[0], "position": nodes["position"], "proof": proofs} | roots)

    for layer in reversed(layers[:-1]):
        blocks = outer.withColumnRenamed("position", "block").groupBy("tree", "block")
        outer = stable(
            _by_block(layer, height).cogroup(blocks).applyInPandas(
                extend, "tree string, position long, proof string, subroot string, root string"
            )
        )
    return outer


def levels_above(digests: list[str], height: int) -> list[list[str]]:
    """The nodes themselves and the levels above them: ``height`` at least, and up to a single node."""
    levels = [digests]
    while len(levels[-1]) > 1 or len(levels) <= height:
        below = levels[-1]
        levels.append([digest("".join(below[at : at + 2])) for at in range(0, len(below), 2)])
    return levels


def proofs_within(levels: list[list[str]], outer: str) -> list[str]:
    """The proof of every node of the lowest level; ``outer`` continues that of the highest."""
    proofs = [outer]
    for level in reversed(levels[:-1]):
        pairs = [(at ^ 1, "r" if at % 2 == 0 else "l") for at in range(len(level))]
        own = [side + level[other] if other < len(level) else "-" for other, side in pairs]
        proofs = [sibling + proofs[at // 2] for at, sibling in enumerate(own)]
    return proofs


def folded(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    for side, other in re.findall("([lr-])([0-9a-f]*)", proof):
        leaf = digest(other + leaf if side == "l" else leaf + other)
    return leaf


def _levels(nodes: pd.DataFrame, block: int, height: int) -> list[list[str]]:
    # All blocks but a tree's last are full, so a first block that is not holds the whole tree.
    whole_tree = block == 0 and len(nodes) < 1 << height
    return levels_above(nodes["digest"].tolist(), 0 if whole_tree else height)


def _finish(block: int, nodes: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    """Proofs of a block's leaves, and the roots that the received rows lead to."""
    nodes = nodes.sort_values("position")
    proofs = proofs_within(_levels(nodes, block, height), outer["proof"][0])
    return pd.DataFrame(
        {
            "id": nodes["id"],
            "leaf": nodes["digest"],
            "subroot": outer["subroot"][0],
            "root": outer["root"][0],
            "proof": proofs,
            "folded_root": list(map(folded, nodes["received"], proofs)),
        }
    )
