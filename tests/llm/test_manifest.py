"""The manifest against a recursive version over lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from hitlens.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def prove(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree and, for every leaf, the siblings before and after its ancestors."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i:i + 16] for i in range(0, len(leaves), 16)]
    root, above = prove([sha("".join(run)) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1:]))] + above[n] for n, run in enumerate(runs) for i in range(len(run))]


@pytest.mark.parametrize("sizes", [[1], [1, 16, 17, 256, 257], [4097, 3]])
def test_proofs_equal_a_recursive_version(spark, sizes):
    names = [None, "", "b", "z", "é"]
    rows = [(i, names[s]) for s, size in enumerate(sizes) for i in range(size)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string").withColumn("leaf", manifest.row_digest("doc_id", "source"))
    got = {(r.source, r.doc_id): r for r in manifest.prove_rows(leaves).collect()}
    assert len(got) == len(rows)
    trees = [prove([leaf_of(i, names[s]) for i in range(size)]) for s, size in enumerate(sizes)]
    root, above = prove([subroot for subroot, _ in trees])
    for s, size in enumerate(sizes):
        for i in range(size):
            row = got[names[s], i]
            assert (row.leaf, row.subroot, row.root) == (leaf_of(i, names[s]), trees[s][0], root)
            assert [tuple(level) for level in row.proof] == trees[s][1][i] + above[s]


def test_a_changed_row_no_longer_leads_to_the_root(spark, odd_docs):
    fields = ("doc_id", "source", "text")
    proved = manifest.prove_rows(odd_docs.withColumn("leaf", manifest.row_digest(*fields)).withColumn("root", F.lit("taken")))
    assert proved.columns == [*odd_docs.columns, "leaf", "root", "subroot", "root_", "proof"]
    assert proved.count() == odd_docs.count()
    for leaf, holds in ((F.col("leaf"), True), (manifest.row_digest("doc_id", "source", F.concat("text", F.lit("."))), False)):
        checked = proved.filter("text is not null").select((manifest.fold(leaf, F.col("proof")) == F.col("root_")).alias("ok"))
        assert {r.ok for r in checked.collect()} == {holds}


def test_an_empty_table_has_an_empty_manifest(no_docs):
    assert manifest.prove_rows(no_docs.withColumn("leaf", manifest.row_digest("doc_id"))).isEmpty()
