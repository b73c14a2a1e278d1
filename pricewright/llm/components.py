"""Connected components of a graph defined by an edge list, or implicitly by groups and a pairwise match predicate."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import changes
from pricewright.llm.batches import Columns, map_groups
from pricewright.runtime.storage import cached_on_disk, materialize

EDGES_PER_TASK = 1_000_000

# Called once with a batch's payloads and block ids, it returns a predicate that tests which pairs of rows match.
# Within one predicate call, all pairs in a block have the same left row.
Matcher = Callable[
    [pa.Array, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_EDGE_SCHEMA = "node long, root long"
_NUM_REPRESENTATIVES = 8


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component. Roots get no row.

    Each task first contracts its edges locally. Large-star and small-star steps (Kiveris et al., 2014) then merge
    the partial components in a logarithmic number of rounds, without collecting any node's adjacency list.
    """
    edges = _contract_edges(edges.toDF("node", "root"), edges_per_task)
    while not _is_star_forest(edges):
        edges = _contract_edges(
            _small_star(materialize(_large_star(edges), "stars")), edges_per_task
        )
    return edges


def with_roots(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``."""
    return rows.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def find_components_in_groups(
    members: DataFrame, matcher: Matcher, tile_bytes: int
) -> DataFrame:
    """Return the components of ``node`` and ``payload`` rows, as if all pairs within each ``group`` were compared.

    Only spanning edges are searched for, so a group of similar rows takes linear time. A group with more than
    ``tile_bytes`` of payload is hash-partitioned into tiles, and a few representatives are replicated to every tile to
    connect them. Rows still outside their group's largest component are then compared against every tile, which keeps
    the result exact.
    """
    derived_columns = {
        "size": F.length("payload"),
        "draw": F.xxhash64("group", "node", "payload"),
    }
    members = materialize(members.withColumns(derived_columns), "members")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("n_rows"),
        F.least(F.ceil(F.sum("size") / tile_bytes), F.count("*")).alias("n_tiles"),
        F.array(F.min("draw"), F.max("draw")).alias("sure_envoys"),
    )
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    large_groups = materialize(group_stats.filter(n_tiles > 1), "groups")
    is_sampled = F.pmod(F.xxhash64("draw"), "n_rows") < F.least(
        F.lit(_NUM_REPRESENTATIVES), F.col("n_rows") / n_tiles
    )
    is_representative = is_sampled | F.array_contains("sure_envoys", F.col("draw"))
    tiles = F.when(is_representative, F.sequence(F.lit(0), n_tiles - 1)).otherwise(
        F.array(F.pmod("draw", n_tiles))
    )
    tiled = members.join(large_groups, "group", "left").withColumn(
        "tile", F.explode(tiles)
    )
    blocks = tiled.withColumns(
        {"block": F.xxhash64("group", "tile"), "settled": F.lit(False)}
    )
    components = connected_components(_find_spanning_edges(blocks, matcher))
    if large_groups.isEmpty():
        return components
    members_with_roots = materialize(
        with_roots(members.join(large_groups, "group", "left_semi"), components),
        "members",
    )
    return connected_components(
        components.union(
            _find_spanning_edges(
                _build_unmatched_blocks(members_with_roots, tile_bytes), matcher
            )
        )
    )


def _build_unmatched_blocks(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Build blocks that pair each unmatched row with every other row in its group.

    Unmatched rows are those outside the group's largest component. They are assigned the lowest tile ids.
    """
    component_sizes = members.groupBy("group", "root").agg(F.sum("size").alias("size"))
    tile_plans = component_sizes.groupBy("group").agg(
        F.max(F.struct("size", "root"))["root"].alias("main_root"),
        F.ceil(F.max("size") / tile_bytes).alias("n_main"),
        F.ceil((F.sum("size") - F.max("size")) / tile_bytes).alias("n_stray"),
    )
    in_main_component = F.col("root") == F.col("main_root")
    n_main_tiles = F.col("n_main")
    n_unmatched_tiles = F.col("n_stray")
    tile_id = F.when(
        in_main_component, n_unmatched_tiles + F.pmod("draw", n_main_tiles)
    ).otherwise(F.pmod("draw", n_unmatched_tiles))
    n_partner_tiles = n_unmatched_tiles + F.when(in_main_component, 0).otherwise(
        n_main_tiles
    )
    return (
        members.join(tile_plans.filter(n_unmatched_tiles > 0), "group")
        .withColumns({"settled": in_main_component, "tile": tile_id})
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_tiles - 1)))
        .withColumn(
            "block",
            F.xxhash64(
                "group", F.least("tile", "partner"), F.greatest("tile", "partner")
            ),
        )
    )


def _find_spanning_edges(blocks: DataFrame, matcher: Matcher) -> DataFrame:
    rows = blocks.select("block", "node", "settled", "payload")
    return map_groups(
        rows, "block", "payload", partial(_search_blocks, matcher), _EDGE_SCHEMA
    )


def _search_blocks(matcher: Matcher, rows: pa.RecordBatch) -> Columns:
    """Find spanning edges in all blocks at once. Each step compares one pivot per block against its unvisited rows."""
    block_ids = np.cumsum(changes(rows["block"].to_numpy())) - 1
    match_pairs = matcher(rows["payload"], block_ids)
    in_main_component = rows["settled"].to_numpy(zero_copy_only=False)
    frontier, unvisited, parent = (
        np.flatnonzero(in_main_component),
        np.flatnonzero(~in_main_component),
        np.full(len(rows), -1),
    )
    pivot = np.zeros(block_ids[-1] + 1, np.int64)
    while len(unvisited):
        pivot[block_ids[unvisited]] = unvisited
        pivot[block_ids[frontier]] = frontier
        frontier, unvisited = (
            indices[pivot[block_ids[indices]] != indices]
            for indices in (frontier, unvisited)
        )
        is_match = match_pairs(pivot[block_ids[unvisited]], unvisited)
        parent[unvisited[is_match]] = pivot[block_ids[unvisited[is_match]]]
        frontier, unvisited = (
            np.append(frontier, unvisited[is_match]),
            unvisited[~is_match],
        )
    nodes = rows["node"].to_numpy()
    return {"node": nodes[parent >= 0], "root": nodes[parent[parent >= 0]]}


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _union_find(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _union_find(pa.concat_batches(buffer))

    with cached_on_disk(edges):
        n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
        return materialize(
            edges.coalesce(n_tasks).mapInArrow(contract_partition, _EDGE_SCHEMA),
            "components",
        )


def _union_find(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each non-root node to its root, using union-find with hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (
        endpoints := root[endpoints][:, root[endpoints[0]] != root[endpoints[1]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("smallest"), F.count("*").alias("degree"))
    )
    return (
        node_stats.filter(
            (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
        ).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.least(F.min("root"), "node"))
        .toDF("root", "smallest")
    )
    return edges.join(min_neighbours, "root").select(
        "node", F.col("smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    rewired_edges = (
        edges.join(min_neighbours, "node")
        .filter(F.col("root") != F.col("smallest"))
        .select("root", "smallest")
    )
    return min_neighbours.union(rewired_edges).toDF("node", "root").distinct()
