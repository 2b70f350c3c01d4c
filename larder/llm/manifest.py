"""A Merkle manifest of a dataset: one root for all rows, and a proof for each row.

The rows of each group (a source, say) are the leaves of a tree in which every
three neighbours are hashed together; the groups' roots form a tree of the same
kind. Proofs are made as octopus multiproofs: a task holds a run of neighbouring
leaves, works out which nodes its rows need and cannot derive, fetches each of
them once, derives the nodes inside its run, and writes every row's own proof
from both. So the tree is stored only above the runs, and no task sees more than
one run of leaves, however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.ranking import global_positions
from larder.sources.tables import bounded_broadcast, ensure_checkpoint_dir, load

WIDTH = 3  # neighbours hashed together
RUN_LEVELS = 7
RUN = WIDTH ** RUN_LEVELS  # leaves of one run: 2,187, so that a run ends where a node of the tree does
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_hash(columns: list[Column]) -> Column:
    """The leaf of a row: the hash of its values, each with its length in bytes before it, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _parents(nodes: list[str]) -> list[str]:
    return [_digest("".join(nodes[i:i + WIDTH])) for i in range(0, len(nodes), WIDTH)]


def _climb(nodes: DataFrame, widest: int) -> tuple[DataFrame, int]:
    """Hash nodes (tree, width, index, hash) together, level by level, until each tree has one node left.

    ``widest`` is the largest width. Returns the hashed runs (tree, level, run, members) of all levels
    and the number of levels.
    """
    runs, level = None, 0
    while widest > 1 or runs is None:
        found = (nodes.filter("width > 1").groupBy("tree", "width", F.expr(f"index div {WIDTH}").alias("run"))
                 .agg(F.array_sort(F.collect_list(F.struct("index", "hash")))["hash"].alias("members"))  # three at most
                 .withColumn("level", F.lit(level)).checkpoint())
        runs = found if runs is None else runs.union(found)
        nodes = found.select("tree", F.expr(f"(width + {WIDTH - 1}) div {WIDTH}").alias("width"), F.col("run").alias("index"),
                             F.sha2(F.array_join("members", ""), 256).alias("hash"))
        widest, level = -(-widest // WIDTH), level + 1
    return runs.select("tree", "level", "run", "members"), level


def _steps(nodes: DataFrame, runs: DataFrame, levels: int, stage: int) -> DataFrame:
    """What each node (tree, index, and any other columns) must be hashed with on its way up, level by level.

    Only the node's siblings are taken from the stored runs, as the texts ``left`` and ``right`` of it.
    """
    above = F.element_at(F.array(*[F.lit(WIDTH ** n).cast("long") for n in range(levels)]), F.col("level") + 1)
    wanted = nodes.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))).withColumn("_at", F.call_function("div", F.col("index"), above)).withColumn("run", F.expr(f"_at div {WIDTH}"))
    place = (F.col("_at") % WIDTH).cast("int")
    return wanted.join(runs, ["tree", "level", "run"]).select(
        *nodes.columns, F.lit(stage).alias("stage"), "level",
        F.array_join(F.slice("members", F.lit(1), place), "").alias("left"),
        F.array_join(F.slice("members", place + 2, F.lit(WIDTH)), "").alias("right"))


def _run_root(leaves: pd.DataFrame) -> pd.DataFrame:
    """The one node above a run of leaves, and how many such nodes its tree has."""
    nodes, width = leaves.sort_values("position")["leaf"].tolist(), int(leaves["width"].iloc[0])
    for _ in range(RUN_LEVELS):
        if width > 1:
            nodes, width = _parents(nodes), -(-width // WIDTH)
    return pd.DataFrame({"tree": [leaves["tree"].iloc[0]], "width": [width], "index": [int(leaves["block"].iloc[0])], "hash": nodes})


def _fold(node: str, steps: list[tuple[str, str]]) -> str:
    for left, right in steps:
        node = _digest(left + node + right)
    return node


def _prove_run(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """The proofs of a run of leaves, from its own nodes and the fetched steps above them."""
    leaves, fetched = leaves.sort_values("position"), fetched.sort_values(["stage", "level"])
    within, beyond = ([*zip(part["left"], part["right"])] for part in (fetched[fetched["stage"] == 0], fetched[fetched["stage"] == 1]))
    tail = "".join(left + right for left, right in within + beyond)
    levels, width = [leaves["leaf"].tolist()], int(leaves["width"].iloc[0]) if len(leaves) else 0
    while width > 1 and len(levels) <= RUN_LEVELS:
        levels.append(_parents(levels[-1]))
        width = -(-width // WIDTH)
    subroot = _fold(levels[-1][0], within) if len(leaves) else None
    whole = _fold(subroot, beyond) if len(leaves) else None
    proofs, folded = [], []
    for i, (leaf, shown) in enumerate(zip(levels[0], leaves["shown"])):
        own = []
        for nodes in levels[:-1]:
            first = i - i % WIDTH
            own.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + WIDTH])))
            i //= WIDTH
        proofs.append(_digest("".join(left + right for left, right in own) + tail))
        # An unchanged leaf leads through the nodes derived above.
        folded.append(whole if shown == leaf else _fold(shown, own + within + beyond))
    return pd.DataFrame({"key": leaves["key"], "leaf": levels[0], "subroot": subroot, "proof_sha256": proofs, "folded_root": folded})


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` (key, group, leaf, shown) and check every row against its root.

    ``key`` is a whole number that orders a group's leaves, nulls first; rows that
    share it follow in the order of their leaves. Groups are ordered by their UTF-8 bytes, null first,
    and null is a group of its own. ``shown`` is the leaf that someone presents for the row.
    Returns key, leaf, subroot (of the group), root, proof_sha256 (the hash of all siblings on
    the way up), folded_root (what ``shown`` and the siblings lead to) and
    verified. An empty table gives no rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # A group's name as text that is never null and keeps the order.
    named = rows.select("key", F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")).alias("tree"), "leaf", "shown")
    placed = global_positions(named, [F.col("tree"), F.col("key").asc_nulls_first(), F.col("leaf"), F.col("shown")])
    trees = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("width")).checkpoint()
    leaves = placed.join(bounded_broadcast(trees), "tree").withColumn("position", F.col("position") - F.col("first")).withColumn(
        "block", F.expr(f"position div {RUN}")).drop("first")
    tops = leaves.select("tree", "block", "position", "width", "leaf").groupBy("tree", "block").applyInPandas(
        _run_root, "tree string, width long, index long, hash string").checkpoint()
    runs, levels = _climb(tops, tops.agg(F.max("width")).first()[0] or 0)
    # The root of a tree: its only top, or the hash of its last run.
    last = runs.groupBy("tree").agg(F.max_by("members", "level").alias("members"))
    subroots = tops.filter("index = 0").join(last, "tree", "left").select(
        "tree", F.coalesce(F.sha2(F.array_join("members", ""), 256), "hash").alias("hash"))
    groups = global_positions(subroots, [F.col("tree")]).checkpoint()
    number = groups.count()
    forest = groups.select(F.lit("").alias("tree"), F.lit(number).alias("width"), (F.col("position") - 1).alias("index"), "hash")
    group_runs, group_levels = _climb(forest, number)
    final = group_runs.orderBy(F.desc("level")).select(F.sha2(F.array_join("members", ""), 256)).first() or groups.select("hash").first()
    beyond = _steps(groups.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("index"), F.col("tree").alias("group")),
                    group_runs, group_levels, 1).drop("tree", "index").withColumnRenamed("group", "tree")
    blocks = tops.select("tree", "index")
    fetched = _steps(blocks, runs, levels, 0).unionByName(blocks.join(beyond, "tree")).withColumnRenamed("index", "block")
    proved = leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(
        _prove_run, "key long, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(final[0] if final else None).cast("string")
    return proved.select("key", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))


def verify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every row of ``documents`` against one root, after removing line breaks from about half of the texts.

    A text is changed where the checksum of its doc_id is even; a row whose text
    had a line break then fails, all others pass. Groups are the sources.
    """
    docs = load(spark, tables_dir, "documents").select(*FIELDS)
    columns = {name: F.col(name) for name in FIELDS}
    altered = columns | {"text": F.replace("text", F.lit("\n"), F.lit(""))}
    leaf = row_hash([*columns.values()])
    hit = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    rows = docs.select(F.col("doc_id").alias("key"), F.col("source").alias("group"), leaf.alias("leaf"),
                       F.when(hit, row_hash([*altered.values()])).alias("shown"))
    return prove_rows(rows.withColumn("shown", F.coalesce("shown", "leaf"))).withColumnRenamed("key", "doc_id")
