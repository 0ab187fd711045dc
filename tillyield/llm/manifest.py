"""A Merkle manifest of documents: digests that prove which documents a data set holds.

Every document is a leaf.  The documents of a source form a tree, and the roots
of all sources form one more tree.  A document's siblings on the way up prove,
with its leaf, that it belongs to the root.  Each level is one table of digests:
fixed-offset lag and lead columns give a node's siblings, and the first node of
each run hashes the run into its parent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillyield.operators.ranking import ordered_positions
from tillyield.sources.storage import ensure_checkpoint_dir

RUN = 16  # neighbouring nodes that share a parent
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, joined; NULL parts are skipped."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """The digest of a row's fields, each with its length in bytes, so that no two rows read alike; NULL is ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``up``, the parent's place, and the digests of the run's nodes ``before`` and ``after`` each node."""
    nodes = nodes.withColumns({"up": F.floor(F.col("at") / RUN), "slot": F.col("at") % RUN})
    run = F.least(F.lit(RUN), F.col("size") - F.col("up") * RUN)
    w = Window.partitionBy("tree", "up").orderBy("at")
    earlier = (F.when(F.col("slot") >= k, F.lag("digest", k).over(w)) for k in range(RUN - 1, 0, -1))
    later = (F.when(F.col("slot") + k < run, F.lead("digest", k).over(w)) for k in range(1, RUN))
    return nodes.withColumns({"before": F.concat_ws("", *earlier), "after": F.concat_ws("", *later)})


def _prove(nodes: DataFrame, above_root: Callable[[DataFrame], DataFrame], size: int) -> DataFrame:
    """Add each node's ``steps`` upward and the columns that ``above_root`` gives its tree.

    ``nodes`` holds ``tree``, ``at`` (the place in the tree, from 0), ``size``
    (nodes of the tree on this level) and ``digest``; ``size`` is the largest of
    all trees.  A tree of one node is finished and passes further levels as it is.
    """
    if size <= 1:
        return above_root(nodes)
    linked = _with_siblings(nodes)
    several = F.col("size") > 1
    parents = linked.where("slot = 0").select(
        "tree",
        F.col("up").alias("at"),
        F.ceil(F.col("size") / RUN).alias("size"),
        F.when(several, digest(F.col("digest"), F.col("after"))).otherwise(F.col("digest")).alias("digest"),
    )
    above = _prove(parents.checkpoint(), above_root, -(-size // RUN)).drop("size", "digest")
    above = above.withColumnsRenamed({"at": "up", "steps": "further"})
    step = F.when(several, F.array(F.struct("before", "after"))).otherwise(F.array().cast(STEPS))
    steps = F.concat(step, "further").alias("steps")
    new = [c for c in above.columns if c not in ("tree", "up", "further")]
    return linked.join(above, ["tree", "up"]).select(*nodes.columns, steps, *new)


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def document_proofs(
    docs: DataFrame, group: str = "source", order: str = "doc_id", leaf: Column | None = None, found: Column | None = None
) -> DataFrame:
    """Build the manifest of ``docs`` and check every document against it.

    ``leaf`` is a document's digest when the manifest is built (by default of
    ``FIELDS``), ``found`` its digest at the time of the check (by default the
    same).  Returns one row per input row: ``order``, ``leaf``, ``subroot`` (of
    its group), ``root``, ``steps`` (its siblings, level by level),
    ``proof_sha256`` (their digest), ``folded_root`` (from ``found`` and the
    siblings) and ``verified``.

    Groups and documents are taken in ascending order, NULL first; NULL is a
    group like any other.  Rows that repeat an ``order`` value are leaves of their
    own, ordered by digest.  An empty table gives an empty result.  Further
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    leaf = leaf_digest() if leaf is None else leaf
    rows = docs.select(
        F.col(group).cast("string").alias("name"),
        F.col(order).alias("key"),
        leaf.alias("digest"),
        (leaf if found is None else found).alias("found"),
    ).checkpoint()
    placed = ordered_positions(rows, [F.asc("name"), F.asc("key"), F.asc("digest"), F.asc("found")])
    # A tree is known by the position of its first document, which also orders the trees.
    groups = placed.groupBy("name").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size")).checkpoint()
    leaves = placed.join(groups, placed["name"].eqNullSafe(groups["name"])).select(
        "tree", (F.col("position") - F.col("tree")).alias("at"), "size", "digest", "key", "found"
    )
    n_groups = groups.count()

    def root(tops: DataFrame) -> DataFrame:
        return tops.withColumns({"steps": F.array().cast(STEPS), "root": F.col("digest")})

    def subroots(tops: DataFrame) -> DataFrame:
        nodes = ordered_positions(tops.select(F.col("tree").alias("group"), "digest"), [F.asc("group")]).select(
            "group", F.lit(0).alias("tree"), (F.col("position") - 1).alias("at"), F.lit(n_groups).alias("size"), "digest"
        )
        proven = _prove(nodes, root, n_groups).select(F.col("group").alias("tree"), "steps", "root")
        return tops.join(proven, "tree").withColumn("subroot", F.col("digest"))

    proven = _prove(leaves, subroots, _largest(groups))
    siblings = F.transform("steps", lambda s: F.concat(s["before"], s["after"]))
    folded = F.aggregate("steps", F.col("found"), lambda node, s: digest(s["before"], node, s["after"]))
    return proven.select(
        F.col("key").alias(order),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "steps",
        digest(F.array_join(siblings, "")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
