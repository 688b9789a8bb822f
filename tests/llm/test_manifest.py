"""The Merkle manifest against trees built in plain Python, on small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tarmac.llm import manifest

ROWS = "name string, id long, text string, root int"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The last digest, and for each node the digests before and after it on every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                siblings = ("".join(nodes[run.start : i]), "".join(nodes[i + 1 : run.stop]))
                for leaf in below[i]:
                    paths[leaf].append(siblings)
        nodes = [_sha("".join(nodes[i] for i in run)) for run in runs]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
    return nodes[0], paths


def _expected(rows):
    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {}
    for name, key, text, _ in rows:
        leaf = _sha(value(name) + value(key) + value(text))
        groups.setdefault(None if name is None else name.encode(), []).append((key is not None, key, leaf))
    trees = {}
    for name in sorted(groups, key=lambda n: (n is not None, n)):
        leaves = [leaf for *_, leaf in sorted(groups[name], key=lambda r: (r[0], r[1] or 0, r[2]))]
        trees[name] = (leaves, *_tree(leaves))
    root, upper = _tree([subroot for _, subroot, _ in trees.values()])
    return sorted(
        (leaf, subroot, root, tuple(path + above))
        for (leaves, subroot, paths), above in zip(trees.values(), upper)
        for leaf, path in zip(leaves, paths)
    )


def _made_up(n, names):
    rng = random.Random(n)
    rows = [(rng.choice(names), i, rng.choice(["Ab", "", None, "é" * 9, f"t{i}"]), 1) for i in range(n)]
    return [*rows, *rows[: n // 9], (names[0], None, "no key", 1), ("lone", 1, None, 1)]


@pytest.mark.parametrize("rows", [_made_up(700, ["a", "a", "a", None, ""]), _made_up(90, [f"é{i}" for i in range(20)]), [("a", 1, "x", 1)]])
def test_trees_and_paths_equal_plain_ones(spark, rows):
    df = spark.createDataFrame(rows, ROWS).withColumn("leaf", manifest.row_digest([F.col(c) for c in ("name", "id", "text")]))
    proven = manifest.build_manifest(df.repartition(5), "name", "id")
    assert proven.columns == ["name", "id", "text", "leaf", "subroot", "root", "path"]
    got = proven.withColumn("changed", F.sha2("leaf", 256)).select(
        "leaf",
        "subroot",
        "root",
        "path",
        manifest.folded(F.col("leaf"), F.col("path")).alias("whole"),
        manifest.folded(F.col("changed"), F.col("path")).alias("broken"),
        manifest.path_digest(F.col("path")).alias("short"),
    ).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got) == _expected(rows)
    assert all(r.whole == r.root != r.broken for r in got)
    assert all(r.short == _sha("".join(before + after for before, after in r.path)) for r in got)


def test_an_empty_table_has_no_manifest(spark):
    none = spark.createDataFrame([], "name string, id long, leaf string")
    assert manifest.build_manifest(none, "name", "id").count() == 0


def test_values_that_look_alike_together_differ(spark):
    df = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "abc"), ("-", "abc"), ("", "abc")], "x string, y string")
    assert df.select(manifest.row_digest([F.col("x"), F.col("y")]).alias("d")).distinct().count() == 5
