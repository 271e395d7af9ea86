"""Distributed random forest training on Spark, based on PLANET (Panda et al., 2009).

A forest's rows are binned and partitioned into *blocks* of bounded size. If there is only one
block, it is replicated to a few tasks, each of which trains a subset of the trees.

Otherwise the *top* of each tree, the nodes with more rows than a block, is grown level by level.
Each task aggregates the stored blocks it reads by node, feature and bin. These histograms are
merged by shard, and each node's best split is appended to a table of splits. That table is
broadcast, so the blocks are not shuffled. Deeper in the tree, histograms would be far larger than
the rows they summarise, so the rows are instead shuffled once to the tasks that grow the remaining
subtrees; see `bundles`.

There can be about as many one-hot slots, and hence histogram cells, as rows. Rows are therefore
partitioned a second time, by slot. Each such block holds all rows for its slots and emits only the
best cell per node. The few *common* slots, which would skew block sizes, are aggregated like bins.

Both strategies produce the same trees, regardless of the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial
from itertools import batched, chain
from typing import Iterator, NamedTuple, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.sql import aliased_columns
from hoopline.models.bundles import bundle_nodes
from hoopline.models.histograms import (
    BinnedBlock,
    ForestSettings,
    Histogram,
    bootstrap_weights,
    quantile_cuts,
)
from hoopline.models.trees import (
    ONE_HOT_OFFSET,
    SPLIT_SCHEMA,
    FeatureBatch,
    Splits,
    to_list_array,
    to_matrix,
)
from hoopline.operators.joins import semi_join, skew_join, union_all
from hoopline.operators.ranking import first_per_key
from hoopline.sources.scratch import materialize, write_down

# Number of rows a task aggregates at a time. A bundle's nodes may have twice as many in total.
BLOCK_ROWS = 1 << 18

# Approximate number of rows sampled per forest to compute quantile bin edges.
CUT_SAMPLE_ROWS = 10_000

SPLITS = f"forest STRING, {SPLIT_SCHEMA}"
_CELLS = "forest STRING, tree BIGINT, shard BIGINT, keys BINARY, sums BINARY"
_BUNDLES = "forest STRING, tree BIGINT, node BIGINT, child BIGINT, bundle BIGINT"
_BUNDLED_ROWS = "forest STRING, bundle BIGINT, packed BINARY"

# Blocks partitioned by slot are numbered after those partitioned by row ID.
_BY_ID = "block < blocks"

_PACKED_ROWS = 1 << 14
_NODES_PER_SHARD = 16
_HISTOGRAMS_AT_ONCE = 16

# Every reader task emits histograms, so use one task per core until each has this many blocks.
_BLOCKS_PER_TASK = 8

# A task builds histograms for batches of trees with up to this many large nodes in total.
_NODES_AT_ONCE = 512

# A slot is common if its rows would fill more than this fraction of a block.
_COMMON_SHARE = 1 / 16

# Rows sampled per block to estimate node overlap. The total sample is capped at one block.
_OVERLAP_SAMPLE_ROWS = 1024

# A task grows trees in batches with about this many rows in total.
_DRAWS_AT_ONCE = 8_000

NamedTables = dict[str, pa.Table]

# PySpark only recognises a batch iterator function if its type hints use the `typing` aliases.
Batches = Iterator[pa.RecordBatch]


class _SerializedBlock(NamedTuple):
    """A block that is deserialized on demand, so that a task can hold several in memory."""

    packed: pa.Buffer
    by_id: bool
    settings: ForestSettings

    def unpacked(self) -> BinnedBlock:
        return BinnedBlock(
            _deserialize_table(self.packed).combine_chunks(), self.settings
        )


class ForestTrainer:
    """Fits forests to materialized `rows` with `forest`, `row_id`, `numbers`, `slots`, `targets`."""

    def __init__(self, rows: DataFrame, settings: ForestSettings, block_rows: int):
        self.rows = rows
        self.settings = settings
        self.block_rows = block_rows
        self.cores = cores = rows.sparkSession.sparkContext.defaultParallelism
        profiles = materialize(_profile_forests(rows), "forest-profiles")
        total_rows, max_rows = (
            n or 1 for n in profiles.selectExpr("sum(size)", "max(size)").first()
        )
        self.largest = max_rows
        self.tasks = 4 * cores + total_rows // block_rows
        self.bundle_work = settings.trees * total_rows / (2 * cores)
        # To use its share of the cores, a small forest is parallelised by tree, a large one by row.
        forest_cores = f"ceil(size * {cores} / {total_rows})"
        is_large = f"size > {block_rows}"
        layout = aliased_columns(
            blocks=f"if({is_large}, greatest(ceil(size / {block_rows}), {forest_cores}), 1)",
            shares=f"if({is_large}, 1, least({settings.trees}, {forest_cores}))",
        )
        self.profiles = profiles.select("*", *layout)

    def splits(self) -> DataFrame:
        """Train on binned features and return the splits, with upper bin edges as thresholds."""
        split_dfs = [
            self._small_forests(),
            *map(self._joined_to_cuts, self._large_forests()),
        ]
        return write_down(union_all(split_dfs), "splits")

    def _joined_to_cuts(self, splits: DataFrame) -> DataFrame:
        threshold_expr = f"if(node > 0 AND input < {ONE_HOT_OFFSET}, cuts[int(input)][int(threshold)], threshold)"
        joined = skew_join(splits, self.profiles, ["forest"]).withColumn(
            "threshold", F.expr(threshold_expr)
        )
        return joined.select(splits.columns)

    def _small_forests(self) -> DataFrame:
        """Train the single-block forests and return their splits.

        Splits can far outnumber rows, so their thresholds are mapped to bin edges within the
        training task to avoid a shuffle.
        """
        profiles = self.profiles.filter("blocks = 1")
        blocks = self._blocks(
            profiles.selectExpr("*", "0L AS block"), self._by_id(profiles)
        )
        replicated_blocks = blocks.selectExpr("*", _explode_range("share", "shares"))
        bin_edges = profiles.selectExpr(
            "forest", "cuts", _explode_range("share", "shares")
        )
        return self._on_rows(
            "share", _grow_full_trees, SPLITS, rows=replicated_blocks, profile=bin_edges
        )

    def _large_forests(self) -> list[DataFrame]:
        """Train the multi-block forests and return their splits."""
        if self.largest <= self.block_rows:
            return []
        profiles = self._with_slot_layout(self.profiles.filter("blocks > 1"))
        block_profiles = profiles.selectExpr(
            "*", _explode_range("block", "blocks + slot_blocks")
        )
        rows = union_all([self._by_id(profiles), self._by_slot(profiles)])
        blocks = write_down(self._blocks(block_profiles, rows), "blocks")
        num_partitions = max(self.cores, math.ceil(blocks.count() / _BLOCKS_PER_TASK))
        top_splits = self._tops(
            blocks.coalesce(num_partitions), profiles.select("forest", "common")
        )
        return [top_splits, self._subtrees(top_splits, blocks.filter(_BY_ID))]

    def _with_slot_layout(self, profiles: DataFrame) -> DataFrame:
        """Add each forest's `common` slots and `slot_blocks`, the block count for its rare slots."""
        rows = semi_join(self.rows, profiles, ["forest"])
        slot_counts = (
            rows.selectExpr("forest", "explode(slots) AS slot")
            .groupBy("forest", "slot")
            .count()
        )
        is_common = f"count > {int(self.block_rows * _COMMON_SHARE)}"
        agg_exprs = aliased_columns(
            common=f"collect_list(slot) FILTER (WHERE {is_common})",
            rare_uses=f"sum(count) FILTER (WHERE NOT {is_common})",
        )
        profiles = profiles.join(
            slot_counts.groupBy("forest").agg(*agg_exprs), "forest", "left"
        )
        slot_blocks_expr = "ceil(blocks * coalesce(rare_uses, 0) / size) AS slot_blocks"
        return write_down(profiles.selectExpr("*", slot_blocks_expr), "forest-profiles")

    def _by_id(self, profiles: DataFrame) -> DataFrame:
        """Assign the given forests' rows to a `block` by row ID hash. Block 0 is never empty."""
        rows = skew_join(
            self.rows, profiles.select("forest", "blocks", "first_id"), ["forest"]
        )
        block_expr = "pmod(xxhash64(row_id) ^ xxhash64(first_id), blocks) AS block"
        return rows.selectExpr(*self.rows.columns, "bigint(NULL) AS slot", block_expr)

    def _by_slot(self, profiles: DataFrame) -> DataFrame:
        """Explode rows to one per rare `slot`, and assign each to a `block` by slot hash."""
        rows = skew_join(
            self.rows, profiles.select("forest", "blocks", "slot_blocks"), ["forest"]
        )
        exploded = rows.selectExpr("*", "explode(slots) AS slot")
        common_slots = profiles.selectExpr("forest", "explode(common) AS slot")
        rare_slot_rows = skew_join(
            exploded, common_slots, ["forest", "slot"], "left_anti"
        )
        block_expr = "blocks + pmod(xxhash64(slot), slot_blocks) AS block"
        return rare_slot_rows.selectExpr(*self.rows.columns, "slot", block_expr)

    def _blocks(self, places: DataFrame, rows: DataFrame) -> DataFrame:
        """Bin `rows` and serialize each block into `packed`. `places` has each block's profile."""
        schema = (
            "forest STRING, block BIGINT, blocks BIGINT, shares BIGINT, packed BINARY"
        )
        return self._meet("block", _bin_rows, schema, profile=places, rows=rows)

    def _tops(self, blocks: DataFrame, layout: DataFrame) -> DataFrame:
        """Compute the virtual splits above the roots, then split nodes larger than a block."""
        partial_roots = self._in_place(blocks.filter(_BY_ID), _sum_roots, SPLITS)
        levels = [
            write_down(
                self._meet("tree", _merge_roots, SPLITS, splits=partial_roots), "splits"
            )
        ]
        has_large_child = f"greatest(left_sums[0], right_sums[0]) > {self.block_rows}"
        for depth in range(self.settings.max_depth):
            if levels[-1].filter(has_large_child).isEmpty():
                break
            level = self._next_level(union_all(levels), depth, blocks, layout)
            levels.append(write_down(level, "splits"))
        return union_all(levels)

    def _next_level(
        self, top_splits: DataFrame, depth: int, blocks: DataFrame, layout: DataFrame
    ) -> DataFrame:
        """Select the best split for each large node at `depth` from the per-shard candidates."""
        shards = math.ceil(
            min(1 << depth, self.largest / self.block_rows) / _NODES_PER_SHARD
        )
        build_histograms = partial(
            _build_histograms, depth=depth, block_rows=self.block_rows, shards=shards
        )
        cells = self._in_place(
            blocks, build_histograms, _CELLS, splits=top_splits, layout=layout
        )
        candidates = self._meet(
            f"shard * {self.settings.trees} + tree",
            partial(_propose_splits, settings=self.settings),
            SPLITS,
            cells=cells,
            splits=top_splits.selectExpr("*", _explode_range("shard", str(shards))),
        )
        return first_per_key(
            candidates, ["forest", "tree", "node"], ["gain DESC", "lot DESC"]
        )

    def _subtrees(self, top_splits: DataFrame, blocks: DataFrame) -> DataFrame:
        """Compute all splits below `top_splits`. A task takes a bundle of nodes and their rows."""
        assign_bundles = partial(
            _assign_bundles, block_rows=self.block_rows, work=self.bundle_work
        )
        bundles = self._on_rows(
            "0L",
            assign_bundles,
            _BUNDLES,
            rows=blocks.filter("block = 0"),
            splits=top_splits,
        )
        bundles = write_down(bundles, "bundles")
        rows = self._in_place(
            blocks,
            _route_rows_to_bundles,
            _BUNDLED_ROWS,
            splits=top_splits,
            nodes=bundles,
        )
        trees = bundles.select("forest", "tree", "bundle").distinct()
        splits = skew_join(top_splits, trees, ["forest", "tree"])
        return self._on_rows(
            "bundle", _grow_subtrees, SPLITS, rows=rows, splits=splits, nodes=bundles
        )

    def _in_place(
        self, blocks: DataFrame, func: Callable, schema: str, **side_inputs: DataFrame
    ) -> DataFrame:
        """Apply `func` to each forest's stored `blocks` within a partition, without a shuffle.

        `func` also receives that forest's `side_inputs`, which are broadcast and have only a few
        rows per large node.
        """
        names, settings = list(side_inputs), self.settings

        def process_partition(batches: Batches) -> Batches:
            # Files are read in order of size, so a forest's blocks are not contiguous.
            rows_by_forest = {}
            for row in chain.from_iterable(
                batch.to_struct_array() for batch in batches
            ):
                rows_by_forest.setdefault(row["forest"], []).append(row)
            for forest, forest_rows in rows_by_forest.items():
                tables = {
                    name: pa.Table.from_struct_array(forest_rows[0][name].values)
                    for name in names
                }
                serialized_blocks = [
                    _SerializedBlock(
                        row["packed"].as_buffer(), row["by_id"].as_py(), settings
                    )
                    for row in forest_rows
                ]
                yield from _with_forest_column(forest, func(serialized_blocks, tables))

        joined = blocks.selectExpr("forest", "packed", f"{_BY_ID} AS by_id")
        for name, df in side_inputs.items():
            collected = df.groupBy("forest").agg(
                F.collect_list(F.struct(*df.columns)).alias(name)
            )
            joined = joined.join(F.broadcast(collected), "forest")
        return joined.mapInArrow(process_partition, schema)

    def _on_rows(
        self, key_expr: str, func: Callable, schema: str, **dfs: DataFrame
    ) -> DataFrame:
        """Cogroup like `_meet`, passing `func` a `BinnedBlock` of the `rows` and all tables."""
        settings = self.settings

        def process_group(pieces: Iterator[NamedTables]) -> Iterator[dict]:
            tables = _concat_named_tables(pieces)
            if len(tables["rows"]):
                rows = pa.concat_tables(
                    map(_deserialize_table, tables["rows"]["packed"].to_pylist())
                )
                rows = rows.combine_chunks()
                yield from func(BinnedBlock(rows, settings), tables)

        return self._meet(key_expr, process_group, schema, **dfs)

    def _meet(
        self, key_expr: str, func: Callable, schema: str, **dfs: DataFrame
    ) -> DataFrame:
        """Cogroup `dfs` by `forest` and the integer SQL `key_expr`, streaming batches through `func`.

        A forest's keys are assigned to partitions round-robin, as hashing so few would cause skew.
        """
        names = list(dfs)

        def process_group(
            group_key: Tuple[pa.Scalar, ...], batches: Batches
        ) -> Batches:
            chunks = (
                {
                    name: pa.Table.from_struct_array(batch[name].flatten())
                    for name in names
                }
                for batch in batches
            )
            yield from _with_forest_column(group_key[0], func(chunks))

        tagged = union_all(
            df.selectExpr("forest", f"{key_expr} AS number", f"struct(*) AS `{name}`")
            for name, df in dfs.items()
        )
        with_task_id = tagged.selectExpr(
            "*", f"int(pmod(hash(forest) + number, {self.tasks})) AS task"
        )
        partitioned = with_task_id.repartitionById(self.tasks, "task")
        # Use empty arrays: null structs with array fields make Arrow batches far slower to build.
        array_cols = {
            name: F.expr(f"if(`{name}` IS NULL, array(), array(`{name}`))")
            for name in names
        }
        groups = partitioned.withColumns(array_cols).groupBy("forest", "number", "task")
        return groups.applyInArrow(process_group, schema)


def _profile_forests(rows: DataFrame) -> DataFrame:
    """Compute each forest's row count (`size`), lowest ID (`first_id`) and bin edges (`cuts`)."""

    def build_profile(sample: pa.Table) -> pa.Table:
        bin_edges = quantile_cuts(to_matrix(sample["numbers"])).tolist()
        return sample.drop_columns("numbers")[:1].append_column(
            "cuts", pa.array([bin_edges])
        )

    sizes = rows.groupBy("forest").agg(
        *aliased_columns(size="count(*)", first_id="min(row_id)")
    )
    # Materialize so Spark knows this table is small and samples the rows before shuffling them.
    sizes = materialize(sizes, "forest-sizes")
    is_sampled = (
        f"pmod(xxhash64('cuts', row_id), size) < {CUT_SAMPLE_ROWS} OR row_id = first_id"
    )
    sample = (
        skew_join(rows, sizes, ["forest"])
        .filter(is_sampled)
        .select(*sizes.columns, "numbers")
    )
    schema = "forest STRING, size BIGINT, first_id BIGINT, cuts ARRAY<ARRAY<DOUBLE>>"
    return sample.groupBy("forest").applyInArrow(build_profile, schema)


def _with_forest_column(forest: pa.Scalar, results: Iterable[dict]) -> Batches:
    for batch in map(pa.record_batch, results):
        yield batch.add_column(0, "forest", pa.repeat(forest, len(batch)))


def _explode_range(name: str, count: str) -> str:
    return f"explode(sequence(0L, {count} - 1)) AS {name}"


def _concat_named_tables(pieces: Iterable[NamedTables]) -> NamedTables:
    pieces = list(pieces)
    return {
        name: pa.concat_tables(chunk[name] for chunk in pieces) for name in pieces[0]
    }


def _serialize_table(table: pa.Table, **encoding: bool) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        store_schema=False,
        write_statistics=False,
        **encoding,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: bytes | pa.Buffer) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(packed)).read(use_threads=False)


def _serialize_histogram(cells: Histogram) -> dict[str, list[bytes]]:
    """Serialize with byte stream split encoding: values rarely repeat, but most of their bytes do."""
    serialize = partial(
        _serialize_table, use_dictionary=False, use_byte_stream_split=True
    )
    return {
        name: [serialize(pa.table({name: v.ravel()}))]
        for name, v in cells._asdict().items()
    }


def _deserialize_histogram(row: dict) -> Histogram:
    keys, sums = (
        _deserialize_table(row[name])[name].to_numpy() for name in Histogram._fields
    )
    return Histogram(keys, sums.reshape(-1, len(keys)))


def _iter_trees(splits: pa.Table) -> Iterator[tuple[int, Splits]]:
    for tree in splits["tree"].unique().to_pylist():
        yield tree, Splits.from_table(splits.filter(pc.equal(splits["tree"], tree)))


def _bin_rows(pieces: Iterator[NamedTables]) -> Iterator[dict]:
    tables = _concat_named_tables(pieces)
    (profile,) = tables["profile"].to_pylist()
    layout = {name: [profile[name]] for name in ("block", "blocks", "shares")}
    chunks = []
    for start in range(0, len(tables["rows"]), _PACKED_ROWS):
        rows = tables["rows"][start : start + _PACKED_ROWS]
        bins = list(map(np.searchsorted, profile["cuts"], to_matrix(rows["numbers"]).T))
        binned = rows.select(["row_id", "slot", "slots", "targets"])
        chunks.append(
            binned.append_column("numbers", to_list_array(np.array(bins, np.uint8).T))
        )
    # Store the block as a single value so it stays intact however Spark splits the files.
    if chunks:
        yield {**layout, "packed": [_serialize_table(pa.concat_tables(chunks))]}


def _grow_full_trees(block: BinnedBlock, tables: NamedTables) -> Iterator[dict]:
    subset_index, num_subsets = (
        tables["rows"][name][0].as_py() for name in ("share", "shares")
    )
    trees = np.arange(subset_index, block.settings.trees, num_subsets)
    num_batches = min(len(trees), len(trees) * len(block.inputs) // _DRAWS_AT_ONCE + 1)
    bin_edges = np.array(tables["profile"]["cuts"][0].as_py())
    for tree_batch in np.array_split(trees, num_batches):
        yield from (
            level.at_cuts(bin_edges).to_columns() for level in block.grow(tree_batch)
        )


def _sum_roots(blocks: list[_SerializedBlock], tables: NamedTables) -> Iterator[dict]:
    for block in map(_SerializedBlock.unpacked, blocks):
        trees = np.arange(block.settings.trees)
        sums = np.vstack(
            [block.bootstrap(tree)[1].right_sums for tree in trees[:, None]]
        )
        yield Splits.above_roots(trees, sums).to_columns()


def _merge_roots(pieces: Iterator[NamedTables]) -> Iterator[dict]:
    sums = 0
    for chunk in pieces:
        partial_roots = Splits.from_table(chunk["splits"])
        sums += partial_roots.right_sums.sum(axis=0, keepdims=True)
    yield Splits.above_roots(partial_roots.trees[:1], sums).to_columns()


def _build_histograms(
    blocks: list[_SerializedBlock],
    tables: NamedTables,
    depth: int,
    block_rows: int,
    shards: int,
) -> Iterator[dict]:
    """Build histograms for the large nodes at `depth`, keyed by child index within each tree.

    The numbers of blocks and large nodes both grow with the row count, so each task pre-aggregates
    before the shuffle.
    """
    common_slots = tables["layout"]["common"][0].as_py() or []
    trees = []
    for tree, top_splits in _iter_trees(tables["splits"]):
        needs_split = (top_splits.child_nodes >> depth == 1) & (
            top_splits.leaf_weights > block_rows
        )
        if needs_split.any():
            trees.append((tree, top_splits, needs_split))
    max_nodes = max((needs_split.sum() for _, _, needs_split in trees), default=1)
    for tree_batch in batched(trees, max(1, _NODES_AT_ONCE // max_nodes)):
        totals = {}
        for serialized_block in blocks:
            for tree, cells in _block_histograms(
                serialized_block, tree_batch, common_slots
            ):
                totals[tree] = (
                    Histogram.sum_of([totals[tree], cells]) if tree in totals else cells
                )
        for tree, total in totals.items():
            for shard, cells in total.shards(shards):
                yield {"tree": [tree], "shard": [shard], **_serialize_histogram(cells)}


def _block_histograms(
    serialized_block: _SerializedBlock,
    trees: Iterable[tuple[int, Splits, np.ndarray]],
    common: list[int],
) -> Iterator[tuple[int, Histogram]]:
    """Yield a block's histogram for each (tree ID, top splits, mask of children to split)."""
    block = serialized_block.unpacked()
    if serialized_block.by_id:
        is_common = np.isin(block.inputs.slots, common)
        slots = np.where(is_common, block.inputs.slots, -1)[:, is_common.any(axis=0)]
    else:
        slots = block.rows["slot"].to_numpy()[:, None]
    for tree, top_splits, needs_split in trees:
        sample = block.descend(top_splits).within(needs_split)
        if not len(sample.rows):
            continue
        if serialized_block.by_id:
            yield tree, block.histogram(sample, slots)
        else:
            yield tree, Histogram.of_slots(sample, slots).best_slots(
                top_splits, block.settings
            )


def _propose_splits(
    pieces: Iterator[NamedTables], settings: ForestSettings
) -> Iterator[dict]:
    """Find a shard's best splits, merging histograms incrementally to avoid holding one per block."""
    totals, split_chunks = [], []
    for chunk in pieces:
        for rows in batched(chunk.pop("cells").to_pylist(), _HISTOGRAMS_AT_ONCE):
            totals = [Histogram.sum_of([*totals, *map(_deserialize_histogram, rows)])]
        split_chunks.append(chunk)
    parents = Splits.from_table(_concat_named_tables(split_chunks)["splits"])
    return (total.best_splits(parents, settings)[1].to_columns() for total in totals)


def _assign_bundles(
    block: BinnedBlock, tables: NamedTables, block_rows: int, work: float
) -> Iterator[dict]:
    """Assign each growable node to a bundle. Unsplit large nodes have no good split, so skip them."""
    top_splits = Splits.from_table(tables["splits"])
    can_grow = (top_splits.leaf_weights <= block_rows) & (
        top_splits.child_nodes < 1 << block.settings.max_depth
    )
    sample_size = _OVERLAP_SAMPLE_ROWS * tables["rows"]["blocks"][0].as_py()
    sample = block.rows.take(
        np.arange(0, len(block.rows), math.ceil(len(block.rows) / sample_size))
    )
    leaf_indices = np.hstack(
        [
            leaves.astype(np.int32)
            for _, leaves in top_splits.leaves(FeatureBatch.of(sample))
        ]
    )
    bundles = bundle_nodes(
        top_splits.leaf_weights * can_grow, leaf_indices, 2 * block_rows, work
    )
    children = np.flatnonzero(bundles >= 0)
    yield {
        "tree": top_splits.trees[children >> 1],
        "node": top_splits.child_nodes[children],
        "child": children,
        "bundle": bundles[children],
    }


def _route_rows_to_bundles(
    blocks: list[_SerializedBlock], tables: NamedTables
) -> Iterator[dict]:
    for serialized_block in blocks:
        yield from _route_block_rows(serialized_block.unpacked(), tables)


def _route_block_rows(block: BinnedBlock, tables: NamedTables) -> Iterator[dict]:
    """Emit each row once per bundle containing a node it reaches in a tree that sampled it."""
    top_splits = Splits.from_table(tables["splits"])
    row_ids = block.rows["row_id"].to_numpy()
    bundle_by_child = np.full(2 * len(top_splits), -1)
    bundle_by_child[tables["nodes"]["child"].to_numpy()] = tables["nodes"][
        "bundle"
    ].to_numpy()
    trees = np.arange(block.settings.trees)
    key_chunks = []
    for rows, leaves in top_splits.leaves(block.inputs):
        routing_keys = bundle_by_child[leaves] * len(row_ids) + rows
        in_bag = bootstrap_weights(block.settings.seed, trees, row_ids[rows]) > 0
        key_chunks.append(np.unique(routing_keys[in_bag & (routing_keys >= 0)]))
    routing_keys = np.sort(np.concatenate(key_chunks))
    boundaries = routing_keys.searchsorted(
        np.arange(1, bundle_by_child.max() + 1) * len(row_ids)
    )
    for bundle, bundle_keys in enumerate(np.split(routing_keys, boundaries)):
        for start in range(0, len(bundle_keys), _PACKED_ROWS):
            rows = block.rows.take(
                bundle_keys[start : start + _PACKED_ROWS] % len(row_ids)
            )
            yield {"bundle": [bundle], "packed": [_serialize_table(rows)]}


def _grow_subtrees(block: BinnedBlock, tables: NamedTables) -> Iterator[dict]:
    trees, nodes = (tables["nodes"][name].to_numpy() for name in ("tree", "node"))
    for tree, top_splits in _iter_trees(tables["splits"]):
        sample = block.descend(top_splits).within(
            np.isin(top_splits.child_nodes, nodes[trees == tree])
        )
        yield from map(Splits.to_columns, block.grow_below(top_splits, sample))
