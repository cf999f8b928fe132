"""A Merkle manifest of a dataset, with an inclusion proof for every row.

Rows are the leaves of one tree for each group (a source); the roots of the groups
are the leaves of a last tree. A node is the SHA-256 of its up to 16 children.
Whoever holds the root can check any row with the row's proof alone.

The trees are built by appending. A leaf's witness starts as a reference to the
open subtree that the leaf joins; each sibling completed later extends that
subtree's list and with it the witnesses of all leaves below. Appends are aligned:
a task takes a block of 4,096 consecutive leaves, whose subtree no other block
touches. The roots of the blocks are appended in the same way, until one is left.
The witnesses of the block roots then extend those of the leaves.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.llm.common import fresh_name, ship
from hitlens.llm.ordering import number_rows
from hitlens.session import materialize

ship(__name__)

FANOUT = 16
#: Levels of the subtree that one task completes.
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS

PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's fields, as lowercase hex digits.

    A field counts as ``-`` if null, else as its length in UTF-8 bytes, a colon
    and its text, so no two different rows are written alike.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def append_all(digests: list[str], levels: int) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """Append leaves to an empty subtree of ``levels`` levels; returns its root and the leaves' witnesses.

    A witness has a pair for each level: the digests of a node's children, and which
    of them is the leaf's own ancestor. The list is shared by all leaves below the
    node and grows while siblings are completed.
    """
    open_nodes: list = [([], []) for _ in range(levels + 1)]
    witnesses: list = [[] for _ in digests]

    def append(level: int, digest: str, below: list) -> None:
        children, members = open_nodes[level]
        if level < levels:
            for witness in below:
                witness.append((children, len(children)))
        children.append(digest)
        members.extend(below)
        if level < levels and len(children) == FANOUT:
            complete(level)

    def complete(level: int) -> None:
        children, members = open_nodes[level]
        open_nodes[level] = ([], [])
        append(level + 1, hashlib.sha256("".join(children).encode()).hexdigest(), members)

    for digest, witness in zip(digests, witnesses):
        append(0, digest, [witness])
    for level in range(levels):
        if open_nodes[level][0]:
            complete(level)
    return open_nodes[levels][0][0], witnesses


def _levels(group_rows: int) -> int:
    """Levels that a block of a tree with so many nodes has."""
    return next((n for n in range(BLOCK_LEVELS) if group_rows <= FANOUT ** n), BLOCK_LEVELS)


def _block_root(table):
    """The root of one block, as a node of the next round."""
    import pyarrow as pa

    table = table.sort_by("place")
    rows = table["group_rows"][0].as_py()
    root, _ = append_all(table["digest"].to_pylist(), _levels(rows))
    return pa.table({"tree": table["tree"].slice(0, 1), "place": pa.array([table["place"][0].as_py() // BLOCK]),
                     "group_rows": pa.array([-(-rows // BLOCK)]), "digest": [root]})


def _extend(nodes, above):
    """Proofs of one block's nodes: their own witnesses, extended by the block root's."""
    import pyarrow as pa

    if not len(nodes) or not len(above):
        return pa.table({**{c: nodes[c].slice(0, 0) for c in nodes.column_names}, "subroot": pa.array([], pa.string()),
                         "proof": pa.array([], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})
    nodes = nodes.sort_by("place")
    _, witnesses = append_all(nodes["digest"].to_pylist(), _levels(nodes["group_rows"][0].as_py()))
    rest = above["proof"][0].as_py()
    proofs = [[{"before": "".join(children[:own]), "after": "".join(children[own + 1:])} for children, own in witness] + rest
              for witness in witnesses]
    subroot = above["subroot"][0].as_py()
    return (nodes.append_column("subroot", pa.array([subroot if subroot is not None else d for d in nodes["digest"].to_pylist()], pa.string()))
            .append_column("proof", pa.array(proofs, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))))


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Append blocks until each tree has one node; returns the nodes of every round, and the roots."""
    rounds, nodes = [], leaves
    while True:
        rounds.append(nodes)
        nodes = materialize(
            nodes.select("tree", "place", "group_rows", "digest").groupBy("tree", F.expr(f"place div {BLOCK}"))
            .applyInArrow(_block_root, "tree string, place long, group_rows long, digest string"), "manifest-nodes")
        if (nodes.agg(F.max("group_rows")).first()[0] or 1) == 1:
            return rounds, nodes


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Extend the witnesses of every round by those of the round above it."""
    for nodes in reversed(rounds):
        schema = T.StructType([*nodes.schema.fields, T.StructField("subroot", T.StringType()), T.StructField("proof", PROOF)])
        above = (nodes.groupBy("tree", F.expr(f"place div {BLOCK}")).cogroup(above.groupBy("tree", "place"))
                 .applyInArrow(_extend, schema))
    return above


def prove_rows(rows: DataFrame, digest: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """Build the manifest over ``rows`` and return them, each with its proof.

    ``digest`` names the column with the rows' digests (see ``row_digest``). In each
    group, rows ascend by ``order`` (nulls first), then by digest. Groups ascend by
    their UTF-8 bytes, a null group first. Adds ``subroot``, ``root`` and ``proof``
    (with an underscore behind the name if ``rows`` has it): for each level from the
    leaf up, the digests before and after its ancestor. ``fold`` gives the root back.
    A tree of one leaf is that leaf, and repeated rows are leaves of their own. An
    empty table has an empty manifest. Pass only columns that you need; all travel along.
    """
    names = [fresh_name(rows, n) for n in ("subroot", "root", "proof")]
    # The mark keeps a null group apart from an empty name, and sorts it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), tree.alias("tree"),
                                     F.col(order).alias("key"), F.col(digest).alias("digest")), "manifest-leaves")
    leaves = materialize(number_rows(leaves, [F.col("key"), F.col("digest")], "tree", "manifest-order").drop("key"), "manifest-places")
    rounds, subroots = _climb(leaves)
    groups = number_rows(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), [F.col("of")], None, "manifest-groups")
    group_rounds, root = _climb(materialize(groups, "manifest-group-places"))
    top = root.select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    above = materialize(_descend(group_rounds, top).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"),
                                                           F.col("digest").alias("subroot"), "proof"), "manifest-group-proofs")
    found = root.first()
    return _descend(rounds, above).select(
        *(F.col("row").getField(c).alias(c) for c in rows.columns), F.col("subroot").alias(names[0]),
        F.lit(found["digest"] if found else None).cast("string").alias(names[1]), F.col("proof").alias(names[2]))
