"""Test splitting large groups into tiles."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from marquee.llm.frames import assign_tiles


def test_tiles_cover_each_cross_cluster_pair_once_and_limit_cluster_replication(spark):
    clusters_by_key = {
        1: [7] * 300 + [8] * 9 + [None] * 9,
        2: [7] * 50,
        3: [None] * 35,
        4: [7, 7, None],
    }
    rows = [
        (key, member, cluster)
        for key, clusters in clusters_by_key.items()
        for member, cluster in enumerate(clusters)
    ]
    entries_df = spark.createDataFrame(rows, "key long, member long, crowd long")
    group_sizes_df = entries_df.groupBy("key").count().toDF("key", "total")
    tiled_rows = assign_tiles(entries_df, group_sizes_df, "key", "member", 10).collect()
    tiles = defaultdict(list)
    for row in sorted(tiled_rows, key=lambda row: row.member):
        tiles[row.key, row.low, row.high].append(row)
    pair_counts = Counter(
        (key, left.member, right.member)
        for (key, low, high), tile in tiles.items()
        for left, right in combinations(tile, 2)
        if low == high or left.part != right.part
    )

    for key, clusters in clusters_by_key.items():
        for (left, left_cluster), (right, right_cluster) in combinations(
            enumerate(clusters), 2
        ):
            assert pair_counts[key, left, right] == 1 or (
                left_cluster is not None and left_cluster == right_cluster
            )
    row_counts = Counter((row.key, row.crowd) for row in tiled_rows)
    assert (row_counts[1, 7], row_counts[2, 7], row_counts[4, 7]) == (600, 0, 2)
    assert max(map(len, tiles.values())) <= 35
