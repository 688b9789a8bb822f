"""A Merkle manifest: one digest vouches for a whole dataset, and a short proof for each of its rows.

The rows of a group, in order, are the leaves of the group's tree. Every ``FANOUT`` nodes in a row become
the digest of their digests, until one is left. The groups' last digests are joined the same way into
the manifest's root. A changed, missing or moved row changes the root.

Each level is one aggregation that spreads a parent's children over ``FANOUT`` columns. All columns in
order give the parent's digest; all but a child's own give the child's part of its proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.workspace import scratch_dir

FANOUT = 8
SLOTS = [f"slot{i}" for i in range(FANOUT)]


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of values that cannot be read in two ways: each has its length before it, a missing one is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    spark = rows.sparkSession
    path = scratch_dir(spark, f"manifest-{name}")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's place ``at`` in its tree, and ``n``, the number of rows there.

    Rows are sorted in ranges, and only the ranges' counts are added up, so a tree may hold any share of the rows.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    place = F.monotonically_increasing_id()  # the range above bit 33, the row's place in it below
    placed = _stored(ranges.withColumn("place", place).withColumn("part", F.shiftright("place", 33)), "order")
    counts = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    by_part = Window.partitionBy("tree").orderBy("part")
    starts = counts.select(
        "tree",
        "part",
        (F.sum("n").over(by_part) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("n"),
    )
    # Read from files, so that Spark knows the true size when it chooses the join.
    return placed.join(_stored(starts, "starts"), ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop(
        "place", "part", "shift"
    )


def _parents(nodes: DataFrame, child: list[str]) -> DataFrame:
    """Every ``FANOUT`` nodes in a row as one row, with a column for each."""
    slot = F.pmod("at", F.lit(FANOUT))
    columns = [F.max(F.when(slot == i, F.struct(*child))).alias(name) for i, name in enumerate(SLOTS)]
    return nodes.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at"), "n").agg(*columns)


def _digest_of(children: DataFrame) -> DataFrame:
    """The nodes that rows of children become."""
    return children.select(
        "tree",
        "at",
        F.ceil(F.col("n") / FANOUT).alias("n"),
        F.sha2(F.concat_ws("", *[f"{s}.digest" for s in SLOTS]), 256).alias("digest"),
    )


def _grow(leaves: DataFrame, child: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """All levels of all trees, lowest first, and the trees' last digests with their ``height``."""
    height = 0
    tops = leaves.where("n = 1").select("tree", "digest", F.lit(0).alias("height"))
    levels = []
    left = leaves.agg(F.max("n")).first()[0] or 0
    nodes = leaves
    while left > 1:
        level = _stored(_parents(nodes.where("n > 1"), child if not levels else ["digest"]), "level")
        levels.append(level)
        nodes = _digest_of(level)
        height += 1
        tops = tops.unionByName(nodes.where("n = 1").select("tree", "digest", F.lit(height).alias("height")))
        left = -(-left // FANOUT)
    return levels, tops


def _descend(levels: list[DataFrame], tops: DataFrame, handed: list[str]) -> DataFrame:
    """Leaves that lie below another node, with the siblings on their way up before those in ``path``.

    ``tops`` has each tree's ``height`` and ``path`` and the columns ``handed`` down to all leaves.
    """
    children = [
        F.struct(
            F.lit(i).alias("slot"),
            F.col(own).alias("child"),
            F.struct(
                F.concat_ws("", *[f"{s}.digest" for s in SLOTS[:i]]).alias("before"),
                F.concat_ws("", *[f"{s}.digest" for s in SLOTS[i + 1 :]]).alias("after"),
            ).alias("siblings"),
        )
        for i, own in enumerate(SLOTS)
    ]
    above = None
    for height in range(len(levels), 0, -1):
        starts = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("at"), "path", *handed)
        parents = starts if above is None else above.select(starts.columns).unionByName(starts)
        above = (
            levels[height - 1]
            .join(parents, ["tree", "at"])
            .select("tree", "at", "path", *handed, F.explode(F.array(*children)).alias("c"))
            .where("c.child is not null")
            .select(
                "tree",
                (F.col("at") * FANOUT + F.col("c.slot")).alias("at"),
                F.concat(F.array("c.siblings"), "path").alias("path"),
                *handed,
                "c.child",
            )
        )
    return above


NO_PATH = "cast(array() as array<struct<before: string, after: string>>)"


def build_manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Places rows in a Merkle tree and proves each one.

    ``leaf`` holds the rows' digests (see ``row_digest``). A group's rows are ordered by ``key``, and groups
    by their value's UTF-8 bytes, a missing one first. Rows with equal or missing keys are ordered by ``leaf``, so
    repeated rows are leaves of their own. Returns all columns of ``rows`` with

    - ``subroot`` and ``root``, the last digest of the row's group and of all groups;
    - ``path``, what ``folded`` needs to get from the leaf to the root: the digests ``before`` and ``after``
      each node on the way, joined, lowest level first (empty for the only row of all).

    Columns of these names in ``rows`` are replaced. An empty table has no root and gives no rows.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("subroot", "root", "path")]).alias("own")
    # A letter before the value keeps the missing one first and apart from the empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.col(f"`{key}`").alias("key"), F.col(f"`{leaf}`").alias("digest"), own)
    leaves = _numbered(_stored(leaves, "leaves"), ["key", "digest"])
    levels, tops = _grow(leaves, ["digest", "own"])

    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "height")
    groups = _numbered(groups, ["name"])
    upper, last = _grow(groups, ["digest", "name", "height"])
    if upper:
        below = _descend(upper, last.select("*", F.expr(NO_PATH).alias("path"), F.col("digest").alias("root")), ["root"])
        proven = below.select(F.col("child.name").alias("tree"), "child.height", F.col("child.digest").alias("subroot"), "root", "path")
    else:  # one group, whose last digest is the root
        proven = groups.select(
            F.col("name").alias("tree"), "height", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.expr(NO_PATH).alias("path")
        )
    proven = _stored(proven, "groups")

    found = leaves.where("n = 1").join(proven, "tree").select("own", "subroot", "root", "path")
    if levels:
        below = _descend(levels, proven, ["subroot", "root"])
        found = found.unionByName(below.select("child.own", "subroot", "root", "path"))
    return found.select("own.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to: the manifest's own root only if the row is the one it was built from."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests in a proof, lowest level first."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)
