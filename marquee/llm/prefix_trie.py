"""Build a prefix trie of conversations and compute how many tokens prefix sharing would save.

1. Hash each turn, and identify each conversation prefix by the sum of its turns' depth-dependent hashes.
2. Deduplicate identical conversations into one weighted sequence, keeping the list of their ids.
3. Mark the sequences that are not a proper prefix of any other as leaves.
4. Compute each node's metrics as sums over the weighted sequences passing through it, with no tree traversal.

Texts are read once and never shuffled. Long conversations are summed in slices, so no task holds one in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.llm.frames import (
    limit_arrow_batch_size,
    checkpoint_and_release,
    salted_join,
)
from marquee.operators.ordering import number_rows, with_running_aggregates
from marquee.runtime import checkpoint

_WORD = r"[^\x20\x09-\x0D]+"
# A prefix is identified by four running sums of hashes. The hashes are 32-bit, so the sums cannot overflow.
_LANES = ("lane0", "lane1", "lane2", "lane3")


def _digest(*cols: Column) -> Column:
    return struct(
        *(
            xxhash64(lit(seed), *cols).alias(field)
            for seed, field in enumerate(("high", "low"))
        )
    )


def _build_prefixes(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one row per conversation and ``depth`` (from 0), with its ``node``, ``parent`` and a ``last`` flag.

    ``n_words`` is the word count of the turn at that depth, and ``words_left`` is the count from that turn to the end.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    n_words = regexp_count(text, lit(_WORD)).cast("long").alias("n_words")
    digest = _digest(role, text).alias("digest")
    row_id = monotonically_increasing_id().alias("copy")
    digests = turns.select(
        col("conv_id").cast("long"), "turn", digest, row_id, n_words
    ).dropna(subset="conv_id")
    digests = checkpoint_and_release(digests)

    hashes = [
        shiftright(xxhash64(lit(lane), "digest", "depth"), 32).alias(lane)
        for lane in _LANES
    ]
    numbered = number_rows(digests, ["conv_id"], ["turn", "digest", "copy"], "depth")
    all_conv_ids = digests.select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(
            conv_ids.select(col("conv_id").cast("long")).dropna()
        )
    roots = all_conv_ids.distinct().withColumns(
        dict.fromkeys(("depth", "n_words", *_LANES), lit(0))
    )
    increments = (
        numbered.select("conv_id", "depth", "n_words", *hashes)
        .unionByName(roots)
        .withColumn("one", lit(1))
    )
    cumulative = with_running_aggregates(
        increments, ["conv_id"], ["depth"], ["one", "n_words", *_LANES]
    )

    sums = {lane: col(f"running_{lane}") for lane in _LANES}
    return cumulative.select(
        "conv_id",
        "depth",
        "n_words",
        _digest(*sums.values()).alias("node"),
        when(
            col("depth") > 0,
            _digest(*(total - col(lane) for lane, total in sums.items())),
        ).alias("parent"),
        (col("running_one") == col("total_one")).alias("last"),
        (col("total_n_words") - col("running_n_words") + col("n_words")).alias(
            "words_left"
        ),
    )


def _paginate_terminal_ids(terminals: DataFrame, page_size: int) -> DataFrame:
    """Paginate the sorted ids of the conversations ending at each ``node``. ``n_ends`` is the total across pages."""
    numbered = number_rows(terminals, ["node"], ["conv_id"], "number", size="n_ends")
    page = expr(f"(number - 1) div {page_size}").alias("page")
    sorted_ids = sort_array(collect_list("conv_id")).alias("conv_ids")
    return numbered.groupBy("node", "depth", "n_ends", page).agg(sorted_ids)


def _build_nodes(prefixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Aggregate the prefixes of the weighted ``sequences`` into trie nodes.

    Each node is owned by the lowest-id sequence passing through it, so a sequence owns every node on its path from its
    ``fork`` depth down. Subtree metrics that count each node once can therefore also be summed over sequences, with
    each sequence contributing the nodes it owns.
    """
    path_sizes = sequences.select("conv_id", "weight", (col("depth") + 1).alias("uses"))
    paths = checkpoint_and_release(
        salted_join(prefixes, path_sizes, "conv_id", "depth")
    )
    internal_nodes = paths.where(~col("last")).select("node").distinct()
    leaves = sequences.join(internal_nodes, "node", "left_anti").select(
        "conv_id", lit(True).alias("leaf")
    )

    owners = paths.groupBy("node", "depth", "n_words").agg(
        F.min("conv_id").alias("conv_id")
    )
    owned = owners.groupBy("conv_id").agg(
        F.min("depth").alias("fork"), F.sum("n_words").alias("own_words")
    )
    stats = checkpoint_and_release(
        path_sizes.drop("weight")
        .join(owned, "conv_id", "left")
        .join(leaves, "conv_id", "left")
    )

    words_left = col("words_left")
    return (
        salted_join(paths, stats, "conv_id", "depth")
        .groupBy("node", "parent", "depth", "n_words")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            count_if(~col("last") & (col("fork") <= col("depth") + 1)).alias(
                "n_children"
            ),
            count("leaf").alias("n_leaves"),
            F.sum(
                col("weight") * words_left - least(words_left, zeroifnull("own_words"))
            ).alias("saved_tokens"),
        )
    )


def _digest_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted pages through SHA-256 and emit each node's digest once all of its ids have been hashed."""
    hasher, n_hashed = hashlib.sha256(), 0
    for batch in batches:
        is_last_page, digests = [], []
        for text, size, n_ends in zip(
            *(batch[name].to_pylist() for name in ("text", "size", "n_ends")),
            strict=True,
        ):
            hasher.update(b"," + text if n_hashed else text)
            n_hashed += size
            is_last_page.append(n_hashed == n_ends)
            if is_last_page[-1]:
                digests.append(hasher.hexdigest())
                hasher, n_hashed = hashlib.sha256(), 0
        yield pa.record_batch(
            {
                "node": batch["node"].filter(is_last_page),
                "ends_sha256": pa.array(digests, pa.string()),
            }
        )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two DataFrames that share the 128-bit join key ``node``.

    ``nodes`` has one row per distinct prefix of ``depth`` turns, starting with the root at depth 0. ``n_convs`` counts
    the conversations sharing the prefix, and ``conv_id``, the lowest of their ids, identifies where to read its turns.
    Each node also has a ``parent``, that parent's lowest id as ``parent_conv_id``, and ``n_children``. ``n_leaves``
    and ``saved_tokens`` cover the node's subtree, including itself. Each node saves the ``n_words`` of its last turn
    for all but one of the conversations that share it.

    ``ends`` lists the ``conv_ids`` that end at each node in ascending order, with one row per ``page``.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls, turns: DataFrame, conv_ids: DataFrame | None = None, page_size: int = 4096
    ) -> PrefixTrie:
        """Build the trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

        ``conv_ids`` can add conversations that have no turns. Turns are compared by a 128-bit hash of their role and
        full text, with nulls treated as empty strings. Words are delimited by ASCII whitespace. Turns are sorted by
        ``turn``, nulls first, with ties broken by hash, so the result is independent of row order. Duplicate rows count
        as repeated turns. Rows with a null ``conv_id`` are dropped, and other columns are ignored. With no
        conversations, the trie has no nodes, not even a root.
        """
        prefixes = checkpoint_and_release(_build_prefixes(turns, conv_ids))
        ends = checkpoint(
            _paginate_terminal_ids(
                prefixes.where("last").select("node", "depth", "conv_id"), page_size
            )
        )
        min_conv_id = col("conv_ids")[0].alias("conv_id")
        weight = col("n_ends").alias("weight")
        sequences = ends.where("page = 0").select("node", "depth", min_conv_id, weight)
        nodes = checkpoint_and_release(_build_nodes(prefixes, sequences))
        parents = nodes.where("n_children > 0").select("node", "conv_id", "n_children")
        return cls(
            salted_join(
                nodes,
                parents.toDF("parent", "parent_conv_id", "uses"),
                "parent",
                "node",
                "left",
            ),
            ends,
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the SHA-256 of the comma-separated decimal ids ending at each node.

        SHA-256 is sequential, so the pages of a long list are serialized in parallel and then streamed through a single
        task in constant memory.
        """
        limit_arrow_batch_size(self.ends.sparkSession)
        text = (
            array_join(col("conv_ids").cast("array<string>"), ",")
            .cast("binary")
            .alias("text")
        )
        pages = self.ends.select(
            "node", "page", "n_ends", array_size("conv_ids").alias("size"), text
        )
        sorted_pages = pages.repartition("node").sortWithinPartitions("node", "page")
        digests = sorted_pages.mapInArrow(
            _digest_pages, "node struct<high: long, low: long>, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )
