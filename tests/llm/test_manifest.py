"""The dataset manifest against a plain tree in memory. All rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from larder.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a tree, and each leaf's siblings on its way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, range(len(at))):
            first = at[i] - at[i] % 3
            path.append(("".join(nodes[first:at[i]]), "".join(nodes[at[i] + 1:first + 3])))
            at[i] //= 3
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain(rows):
    """What ``prove_rows`` should return for rows (key, group, leaf, shown)."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups}
    trees = {g: climb([r[2] for r in members[g]]) for g in groups}
    root, tops = climb([trees[g][0] for g in groups])
    result = []
    for group, top in zip(groups, tops):
        subroot, paths = trees[group]
        for (key, _, leaf, shown), path in zip(members[group], paths):
            node = shown
            for left, right in path + top:
                node = digest(left + node + right)
            proof = digest("".join(left + right for left, right in path + top))
            result.append((key, leaf, subroot, root, proof, node, node == root))
    return sorted(result, key=repr)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"hot": 7_000, "web": 2_187, "é": 10, None: 4, "": 2, "z": 28, "b": 2_188, "c": 1}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 10_007, group, digest(f"{group} {i}"), digest(f"{group} {i}" if i % 3 else f"changed {i}"))
            for group, size in sizes.items() for i in range(size)]
    frame = spark.createDataFrame(rows, "key long, group string, leaf string, shown string").withColumn("tree", F.lit("taken"))
    assert sorted(map(tuple, manifest.prove_rows(frame).collect()), key=repr) == plain(rows)


def test_repeated_and_missing_keys(spark):
    leaves = [(None, "a", digest("1")), (None, "a", digest("2")), (5, "a", digest("3")), (5, "a", digest("3")), (5, None, digest("4"))]
    rows = [(*leaf, leaf[2]) for leaf in leaves]
    frame = spark.createDataFrame(rows, "key long, group string, leaf string, shown string")
    assert sorted(map(tuple, manifest.prove_rows(frame).collect()), key=repr) == plain(rows)
    assert manifest.prove_rows(frame.limit(0)).count() == 0


def test_a_row_is_hashed_with_its_lengths(spark):
    rows = spark.createDataFrame([(5, "é", None), (51, "", "x")], "a long, b string, c string")
    found = [r[0] for r in rows.select(manifest.row_hash([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert found == [digest("1:52:é-"), digest("2:510:1:x")]
