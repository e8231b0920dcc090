"""A Merkle manifest: a root hash that commits to a whole dataset, plus a short inclusion proof for each record.

Each source has a tree over its records, and a top-level tree combines the per-source subroots. Only every
``stride``-th level is stored. To generate proofs, the intermediate levels are recomputed from the stored nodes below
them, one aligned subtree at a time, and are discarded once the sibling hashes have been extracted. No row ever holds
more than one such subtree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from marquee.llm.frames import salted_join
from marquee.operators.joins import semi_join
from marquee.operators.ordering import number_rows
from marquee.runtime import checkpoint

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Limits row size: a single row holds a whole subtree and, temporarily, the proofs of all its leaves.
_MAX_SUBTREE_SIZE = 4096
_METADATA_SCHEMA = "arity int, stride int, fields array<string>, tiers int, root string"


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<string value>``, or as ``-`` if null."""

    def encode_field(name: str) -> Column:
        value = col(name).cast("string")
        return coalesce(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    return sha2(concat(*map(encode_field, fields)), 256)


def combine_hashes(hashes: Column) -> Column:
    """Return the SHA-256 of the concatenated hex digests."""
    return sha2(array_join(hashes, ""), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, without needing the manifest. A null leaf returns null."""

    def hash_parent(node: Column, step: Column) -> Column:
        return combine_hashes(array_insert(step["siblings"], step["place"] + 1, node))

    return when(leaf.isNotNull(), aggregate(proof, leaf, hash_parent))


def _build_subtrees(tier: DataFrame, arity: int) -> DataFrame:
    """Return one row per aligned subtree of a stored level, with its ``members`` and all ``levels`` up to its root."""

    def append_level(levels: Column, _: Column) -> Column:
        last = element_at(levels, -1)
        starts = sequence(lit(1), array_size(last), lit(arity))
        return concat(
            levels,
            array(
                transform(
                    starts, lambda start: combine_hashes(F.slice(last, start, arity))
                )
            ),
        )

    member = struct("place", *tier.drop("place", "parent", "steps").columns)
    grouped = tier.groupBy("parent", "steps").agg(
        sort_array(collect_list(member)).alias("members")
    )
    iterations = array_repeat(lit(0), col("steps"))
    return grouped.withColumn(
        "levels", aggregate(iterations, array(col("members.hash")), append_level)
    )


def _subtree_root() -> Column:
    return element_at("levels", -1)[0]


def _build_trees(
    nodes: DataFrame, arity: int, stride: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees and return their stored levels, lowest first, and one root node per tree.

    ``nodes`` holds each leaf's ``tree``, its zero-based ``position`` and the ``width`` of its level. A shorter tree
    propagates its root unchanged through the remaining tiers, as subtrees with zero ``steps``.
    """
    subtree_size = arity**stride
    width = col("width")
    position = col("position")
    layout = {
        "parent": struct(
            "tree", expr(f"position div {subtree_size}").alias("position")
        ),
        "place": (position % subtree_size).cast("int"),
        "steps": sum((width > arity**level).cast("int") for level in range(stride)),
    }
    tiers: list[DataFrame] = []
    while not tiers or not tiers[-1].where(width > subtree_size).isEmpty():
        tiers.append(checkpoint(nodes.withColumns(layout).drop("tree", "position")))
        nodes = _build_subtrees(
            tiers[-1].select(*layout, "hash", "width"), arity
        ).select(
            col("parent").alias("node"),
            "parent.*",
            _subtree_root().alias("hash"),
            expr(f"(members[0].width - 1) div {subtree_size} + 1").alias("width"),
        )
    return tiers, nodes


@dataclass(frozen=True)
class MerkleManifest:
    """The stored levels (tiers) of a Merkle tree, from the leaves up. Consecutive tiers are ``stride`` levels apart."""

    tiers: tuple[DataFrame, ...]
    arity: int
    stride: int
    fields: tuple[str, ...]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        arity: int = 16,
        stride: int = 2,
        fields: Sequence[str] = FIELDS,
    ) -> MerkleManifest:
        """Hash the ``fields`` of each row into a leaf, and each group of ``arity`` consecutive nodes into a parent.

        Leaves are sorted by ``doc_id`` within each ``source``, and sources are sorted bytewise. The last group of a
        level may be smaller, even a single node. The root of a single-leaf tree is the leaf itself. ``stride`` trades
        storage for recomputation and does not affect any hash.

        Null sources and ids sort first. Every row becomes a leaf, including duplicates, and rows with the same id are
        sorted by hash. Texts of any length are hashed once, in full, and are never shuffled. Other columns are
        ignored. An empty input has no root and no proofs.
        """
        if arity < 2 or stride < 1 or arity**stride > _MAX_SUBTREE_SIZE:
            raise ValueError(
                f"a subtree of arity ** stride nodes must have from 2 to {_MAX_SUBTREE_SIZE} of them"
            )

        def add_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
            numbered = number_rows(nodes, ["tree"], order_by, "position", size="width")
            return numbered.withColumn("position", col("position") - 1)

        # "copy" is a unique tiebreaker, so even a large group of duplicate rows can be split into slices.
        leaves = docs.select(
            col("source").cast("string").alias("tree"),
            "doc_id",
            leaf_hash(fields).alias("hash"),
            monotonically_increasing_id().alias("copy"),
        )
        lower, subroots = _build_trees(
            add_positions(checkpoint(leaves), "doc_id", "hash", "copy").drop("copy"),
            arity,
            stride,
        )
        top_tree_id = lit(None).cast("string").alias("tree")
        sources = subroots.select(
            "node", "hash", col("hash").alias("subroot"), top_tree_id
        )
        upper, _ = _build_trees(add_positions(sources, "node"), arity, stride)
        return cls((*lower, *upper), arity, stride, tuple(fields))

    def root(self) -> str | None:
        """Return the root hash that commits to all records, or ``None`` if the manifest is empty."""
        root_row = (
            _build_subtrees(self.tiers[-1], self.arity).select(_subtree_root()).first()
        )
        return root_row and root_row[0]

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return inclusion proofs for all records, or only for ``doc_ids`` if given.

        The columns are ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``. A proof has one step per
        level from the leaf up: the node's index in its group (``place``) and its ``siblings`` from left to right. With
        ``doc_ids``, only the subtrees above those records are recomputed.
        """
        if doc_ids is None:
            return self._descend(self.tiers)
        doc_ids, tiers = doc_ids.toDF("doc_id"), []
        path_nodes = semi_join(self.tiers[0], doc_ids, ["doc_id"])
        for tier in self.tiers:
            if tiers:
                path_nodes = semi_join(
                    tier, tiers[-1].select(col("parent").alias("node")), ["node"]
                )
            tiers.append(semi_join(tier, path_nodes, ["parent"]))
        return semi_join(self._descend(tiers), doc_ids, ["doc_id"])

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify each proof against the current version of its record in ``docs``.

        Returns ``proofs`` plus ``folded_root``, recomputed from the current record and the original siblings, and
        ``verified``, which is true if it matches the root. A deleted record has a null ``folded_root``. For duplicate
        ids, a leaf is checked against an identical row if one remains, otherwise against the row with the lowest hash.
        Rows that were never in the manifest are not reported.
        """
        key = struct("doc_id").alias("key")
        row_count = count("*").alias("uses")
        current_hashes = checkpoint(
            docs.select(key, leaf_hash(self.fields).alias("hash"))
        )
        by_hash = (
            current_hashes.groupBy("hash")
            .agg(row_count)
            .withColumn("same", col("hash"))
        )
        by_id = current_hashes.groupBy("key").agg(
            row_count, F.min("hash").alias("other")
        )
        leaves = salted_join(
            self.tiers[0].select("*", key), by_hash, "hash", "parent", "left"
        )
        leaves = salted_join(leaves, by_id, "key", "parent", "left")
        leaves = leaves.select(
            *self.tiers[0].columns, coalesce("same", "other").alias("found")
        )
        proofs = self._descend([leaves, *self.tiers[1:]], "found")
        recomputed = proofs.withColumn(
            "folded_root", root_from_proof(col("found"), col("proof"))
        ).drop("found")
        return recomputed.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def save(self, path: str) -> None:
        """Write the tiers to a new directory. Metadata (``shape``) goes last, so a partial write cannot be loaded."""
        for index, tier in enumerate(self.tiers):
            tier.write.parquet(f"{path}/tier-{index}")
        metadata = (
            self.arity,
            self.stride,
            list(self.fields),
            len(self.tiers),
            self.root(),
        )
        self.tiers[0].sparkSession.createDataFrame(
            [metadata], _METADATA_SCHEMA
        ).coalesce(1).write.json(f"{path}/shape")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MerkleManifest:
        """Load a saved manifest."""
        metadata = spark.read.schema(_METADATA_SCHEMA).json(f"{path}/shape").first()
        tiers = tuple(
            spark.read.parquet(f"{path}/tier-{index}")
            for index in range(metadata.tiers)
        )
        return cls(tiers, metadata.arity, metadata.stride, tuple(metadata.fields))

    def _descend(self, tiers: Sequence[DataFrame], *extra_cols: str) -> DataFrame:
        """Build proofs top-down. Each subtree joins its root's proof once, so leaf proofs are never shuffled."""
        proofs = None
        for tier in reversed(tiers):
            subtrees = _build_subtrees(tier.drop("width"), self.arity)
            if proofs is None:
                subtrees = subtrees.withColumns(
                    {"root": _subtree_root(), "proof": array()}
                )
            else:
                parent_proofs = proofs.drop(
                    "parent", "place", "hash"
                ).withColumnRenamed("node", "parent")
                subtrees = subtrees.join(parent_proofs, "parent")
            inherited_cols = subtrees.drop(
                "steps", "members", "levels", "proof"
            ).columns
            proofs = subtrees.select(
                *inherited_cols, inline(transform("members", self._with_proof))
            )
        source = col("parent.tree").alias("source")
        leaf = col("hash").alias("leaf")
        return proofs.select(
            "doc_id", source, leaf, "subroot", "root", "proof", *extra_cols
        )

    def _with_proof(self, member: Column) -> Column:
        """Add ``proof`` to a subtree member: its steps within the subtree, followed by the subtree root's proof."""

        def build_step(height: int) -> Column:
            level = get("levels", height)
            idx = (member["place"] / self.arity**height).cast("int")
            slot = idx % self.arity
            siblings = concat(
                F.slice(level, idx - slot + 1, slot),
                F.slice(level, idx + 2, self.arity - 1 - slot),
            )
            return struct(slot.alias("place"), siblings.alias("siblings"))

        subtree_steps = F.slice(
            array(*map(build_step, range(self.stride))), 1, col("steps")
        )
        return member.withField("proof", concat(subtree_steps, "proof"))
