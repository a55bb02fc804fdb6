"""A Merkle manifest of a dataset: one hash stands for all rows, and short proofs tie each row to it.

Every row is a leaf. The leaves of a tree (a source, say) stand in order; runs of ``fanout`` of them are hashed
into parents until one hash is left, and the trees' hashes make one more tree. To climb a level, conditional
aggregates spread each parent's children into ``fanout`` columns: all of them joined give the parent's hash, and
without a row's own column they are its siblings, the row's proof at that level.

Rows climb several levels within blocks of neighbours, so a large tree is spread over many tasks. One row of each
block climbs on, and takes the upper part of the proofs back to its block.

Rows of equal place, as repeated rows are, stand in the order of their hashes. Rows whose tree is null form a tree
of their own, the first. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import fresh_dir


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of texts written one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_hash(*values: Column) -> Column:
    """Hash of a row's values, each with its length in bytes, so that different rows never give the same text."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def with_proofs(leaves: DataFrame, fanout: int = 3, block_levels: int = 5) -> DataFrame:
    """Adds ``subroot`` (the tree's hash), ``root`` and ``proof`` to leaves with the columns tree, place and node.

    ``tree`` is a text, ``place`` orders the leaves of a tree, ``node`` is a leaf's hash. A proof has one entry for
    each level that a leaf climbs: the siblings before it (``left``) and after it (``right``), joined.
    """
    path = fresh_dir(leaves.sparkSession, "merkle")
    steps, subroots = _climb(leaves, f"{path}/leaves", fanout, block_levels)
    upper_leaves = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "node")
    upper_steps, root = _climb(upper_leaves, f"{path}/trees", fanout, block_levels)
    root = root.select("tree", "pos", F.expr("array() :: array<struct<left: string, right: string>>").alias("above"), F.col("node").alias("root"))
    trees = _descend(upper_steps, root).select(F.col("place").alias("tree"), "proof", "root")
    subroots = subroots.withColumnRenamed("node", "subroot").alias("s").join(trees.alias("t"), F.expr("s.tree <=> t.tree"))
    return _descend(steps, subroots.select("s.tree", "pos", F.col("proof").alias("above"), "root", "subroot"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof. It equals the dataset's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, siblings: digest(siblings["left"], node, siblings["right"]))


def _positions(rows: DataFrame, path: str) -> DataFrame:
    """Adds ``pos``, from 0, and ``size``, the number of rows, for each tree; no task holds a whole tree.

    Sorted parts are written once. A row's place in its part and the sizes of the parts before give its position.
    """
    ordered = rows.repartitionByRange("tree", "place", "node").sortWithinPartitions("tree", "place", "node")
    ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    ordered = rows.sparkSession.read.parquet(path)
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    rows = ordered.alias("r").join(parts.alias("p"), F.expr("r.tree <=> p.tree AND r.part = p.part"))
    return rows.select("r.*", (F.col("row") + F.col("shift")).alias("pos"), "size").drop("part", "row")


def _climb(leaves: DataFrame, path: str, fanout: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Lets nodes climb ``levels`` levels at a time until each tree has one: all steps, and (tree, pos, size, node)."""
    read = leaves.sparkSession.read
    leaves.write.parquet(f"{path}/hashed")
    nodes, steps = _positions(read.parquet(f"{path}/hashed"), f"{path}/ordered"), []
    while True:
        _climb_blocks(nodes, fanout, levels).write.parquet(f"{path}/{len(steps)}")
        steps.append(read.parquet(f"{path}/{len(steps)}"))
        first = F.col("pos") % fanout**levels == 0
        size = F.ceil(F.col("size") / fanout**levels)
        nodes = steps[-1].where(first).select("tree", F.col("block").alias("pos"), size.alias("size"), F.col("top").alias("node"))
        if nodes.where("size > 1").isEmpty():
            return steps, nodes


def _climb_blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Adds each node's ``block``, the hash at the ``top`` of the block, and the ``siblings`` on the way."""
    rows = nodes.withColumn("block", F.expr(f"pos div {fanout**levels}")).repartition("tree", "block").withColumn("top", F.col("node"))
    for level in range(levels):
        width = fanout**level
        own, climbs = F.expr(f"pos div {width} % {fanout}"), F.col("size") > width
        parent = Window.partitionBy("tree", "block", F.expr(f"pos div {width * fanout}"))
        rows = rows.select("*", *(F.coalesce(F.max(F.when(own == slot, F.col("top"))).over(parent), F.lit("")).alias(f"slot{slot}") for slot in range(fanout)))
        slots = {slot: F.col(f"slot{slot}") for slot in range(fanout)}
        left = F.concat(*(F.when(own > slot, text).otherwise("") for slot, text in slots.items()))
        right = F.concat(*(F.when(own < slot, text).otherwise("") for slot, text in slots.items()))
        rows = rows.withColumns(
            {f"siblings{level}": F.when(climbs, F.struct(left.alias("left"), right.alias("right"))), "top": F.when(climbs, digest(*slots.values())).otherwise(F.col("top"))}
        ).drop(*(f"slot{slot}" for slot in range(fanout)))
    siblings = [f"siblings{level}" for level in range(levels)]
    return rows.withColumn("siblings", F.array_compact(F.array(*siblings))).drop(*siblings)


def _descend(steps: list[DataFrame], upper: DataFrame) -> DataFrame:
    """Takes what lies above each block, its proof in ``above`` and other columns, down to the leaves."""
    for step in reversed(steps):
        others = [c for c in upper.columns if c not in ("tree", "pos", "above", "node")]
        joined = step.alias("n").join(upper.alias("u"), F.expr("n.tree <=> u.tree AND n.block = u.pos"))
        below = [c for c in step.columns if c not in ("block", "top", "siblings", "size")]
        upper = joined.select(*(f"n.{c}" for c in below), F.concat("n.siblings", "u.above").alias("above"), *(f"u.{c}" for c in others))
    return upper.drop("pos").withColumnRenamed("above", "proof")


def manifest(docs: DataFrame, fanout: int = 3) -> DataFrame:
    """doc_id, leaf, subroot of its source, root and proof of every document, also for its text without line breaks.

    ``joined_leaf`` is the leaf that the document would be if its text had lost its line breaks, a change that
    easily goes unnoticed; ``folded(joined_leaf, proof)`` shows that the manifest finds it.
    """
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        F.col("source").cast("string").alias("tree"),
        F.col("doc_id").alias("place"),
        record_hash(*head, F.col("text")).alias("node"),
        record_hash(*head, F.replace("text", F.lit("\n"), F.lit(""))).alias("joined_leaf"),
    )
    rows = with_proofs(leaves, fanout)
    return rows.select(F.col("place").alias("doc_id"), F.col("node").alias("leaf"), "joined_leaf", "subroot", "root", "proof")


def verify_joined_lines(docs: DataFrame, fanout: int = 3) -> DataFrame:
    """Checks every document against the manifest, after half of them, chosen by id, lost their line breaks."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaf = F.when(changed, F.col("joined_leaf")).otherwise(F.col("leaf"))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    rows = manifest(docs, fanout).select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), folded(leaf, F.col("proof")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
