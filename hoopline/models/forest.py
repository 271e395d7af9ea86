"""Multi-output random forests, trained on a whole table or separately for each group of rows.

Each split minimises the squared error summed over all targets. A prediction is therefore a single
weighted mean of training rows, and preserves any linear constraint that they all satisfy, such as
mirrored margins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from hoopline.functions.sql import aliased_columns
from hoopline.models.growth import BLOCK_ROWS, SPLITS, ForestTrainer
from hoopline.models.histograms import ForestSettings, bootstrap_weights
from hoopline.models.trees import (
    ONE_HOT_OFFSET,
    FeatureBatch,
    Splits,
    to_list_array,
    to_matrix,
)
from hoopline.operators.joins import skew_join, union_all
from hoopline.shipping import ship_library
from hoopline.sources.scratch import materialize

DEFAULT_FOREST = ForestSettings()

# Above this size, splits are joined to the rows being scored instead of being broadcast.
MAX_BROADCAST_BYTES = 64 << 20

_READ = ("forest", "numbers", "slots")
_NODE = ["forest", "tree", "node"]
_SUMS = ["left_sums", "right_sums"]

# Evaluates one forest on a batch: one output row per input row, all NaN if there is no result.
ForestEvaluator = Callable[[Splits, pa.Table], np.ndarray]


def to_examples(
    rows: DataFrame,
    numbers: Iterable[str],
    targets: Iterable[str] = (),
    forest: str = "''",
) -> DataFrame:
    """Add the columns `Forests` requires, from SQL for the features, targets and group key."""
    arrays = {"numbers": numbers, "targets": targets}
    return rows.select(
        "*",
        *aliased_columns(
            {
                k: f"CAST(array({', '.join(v)}) AS ARRAY<DOUBLE>)"
                for k, v in arrays.items()
            }
        ),
        *aliased_columns(
            forest=f"string({forest})", slots="CAST(array() AS ARRAY<BIGINT>)"
        ),
    )


@dataclass(frozen=True)
class Forests:
    """One random forest per value of the `forest` column, stored as `splits`; see `trees`.

    A row's features are `numbers`, a fixed-length array without nulls, and `slots`, its active
    one-hot indices. The numbers of rows, slots and forests are unbounded. Each forest has fewer
    than `trees * 2 ** max_depth` splits and must fit in a single task's memory.
    """

    splits: DataFrame

    @classmethod
    def grow(
        cls,
        examples: DataFrame,
        row_id: str,
        settings: ForestSettings = DEFAULT_FOREST,
        block_rows: int = BLOCK_ROWS,
    ) -> Forests:
        """Fit forests to the `targets` array, bootstrapping by integer `row_id`; see `growth`."""
        ship_library(examples.sparkSession)
        training_df = materialize(
            _select_training_columns(examples, row_id), "examples"
        )
        return cls(ForestTrainer(training_df, settings, block_rows).splits())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forests:
        return cls(spark.read.schema(SPLITS).parquet(path))

    def save(self, path: str) -> None:
        self.splits.write.parquet(path)

    def absorb(self, examples: DataFrame, row_id: str, seed: int) -> Forests:
        """Return forests with node sums updated from new rows, bootstrapped as in `grow`.

        This takes one pass over the new rows and does not reread earlier ones. Sums are additive,
        so rows can be batched in any way. Rows with no matching forest are ignored. Tree
        structure and gains are unchanged.
        """
        if self.is_empty:
            return self
        ship_library(examples.sparkSession)
        (num_sums,) = self.splits.select(F.size("left_sums")).first()

        def compute_deltas(block: pa.Table, splits: pa.Table) -> pa.Table:
            return (
                _compute_split_sums(block, splits, seed)
                if len(splits)
                else splits.select(_NODE + _SUMS)
            )

        schema = self.splits.select(_NODE + _SUMS).schema.toNullable()
        deltas = self._blocks(_select_training_columns(examples, row_id)).applyInArrow(
            compute_deltas, schema
        )
        agg_exprs = {
            name: f"max({name})" for name in self.splits.columns if name not in _NODE
        }
        for name in _SUMS:
            agg_exprs[name] = (
                f"array({', '.join(f'sum({name}[{i}])' for i in range(num_sums))})"
            )
        splits = (
            union_all([self.splits, deltas])
            .groupBy(_NODE)
            .agg(*aliased_columns(agg_exprs))
        )
        return Forests(materialize(splits.select(self.splits.columns), "splits"))

    def pruned(self, trees: int, max_depth: int) -> Forests:
        """Prune to `trees` trees and `max_depth`, equivalent to training with those settings."""
        return Forests(
            self.splits.where(f"tree < {trees:d} AND node < {1 << max_depth}")
        )

    def nodes(self) -> DataFrame:
        """Return every node with its `samples` and `means`. Internal nodes also have a `gain` and a
        split condition: whether a numeric `input` exceeds `threshold`, or a `slot` is set.
        """
        children_expr = (
            "stack(2, 2 * node, left_sums, 2 * node + 1, right_sums) AS (node, sums)"
        )
        is_slot = f"input >= {ONE_HOT_OFFSET}"
        nodes = self.splits.selectExpr("forest", "tree", children_expr).where(
            "node > 0"
        )
        return nodes.join(self.splits, ["forest", "tree", "node"], "left").select(
            "forest",
            "tree",
            "node",
            "threshold",
            "gain",
            *aliased_columns(
                input=f"if({is_slot}, NULL, input)",
                slot=f"if({is_slot}, input - {ONE_HOT_OFFSET}, NULL)",
                samples="bigint(sums[0])",
                means="transform(slice(sums, 2, size(sums)), total -> total / sums[0])",
            ),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add `prediction`, an array with one value per target, or null if no forest matches."""

        def predict_batch(splits: Splits, rows: pa.Table) -> np.ndarray:
            return splits.predict(FeatureBatch.of(rows))

        return self._evaluate(examples, "prediction", predict_batch)

    def out_of_bag(self, examples: DataFrame, row_id: str, seed: int) -> DataFrame:
        """Add an out-of-bag `prediction` to each training row, using trees that did not sample it.

        This estimates generalisation error without a holdout set. `row_id` and `seed` must match
        those used in `grow`. The prediction is null for a row that every tree sampled.
        """

        def predict_batch(splits: Splits, rows: pa.Table) -> np.ndarray:
            row_ids = rows[row_id].to_numpy()
            return splits.predict_unseen(
                FeatureBatch.of(rows),
                lambda trees, indices: bootstrap_weights(seed, trees, row_ids[indices]),
            )

        return self._evaluate(examples, "prediction", predict_batch, row_id)

    def explain(self, examples: DataFrame) -> DataFrame:
        """Add `contributions`: the flattened `Splits.contributions`, each term with all targets.

        The terms sum to the prediction. The column is null if no forest matches.
        """

        def explain_batch(splits: Splits, rows: pa.Table) -> np.ndarray:
            return splits.contributions(FeatureBatch.of(rows)).reshape(len(rows), -1)

        return self._evaluate(examples, "contributions", explain_batch)

    @property
    def is_empty(self) -> bool:
        return not self._bytes

    @cached_property
    def _bytes(self) -> int:
        return self.splits.selectExpr("sum(64 + 16 * size(left_sums))").first()[0] or 0

    @cached_property
    def _broadcast(self) -> Broadcast[dict[str, Splits]] | None:
        if self._bytes > MAX_BROADCAST_BYTES:
            return None
        return self.splits.sparkSession.sparkContext.broadcast(
            _group_splits_by_forest(self.splits.toArrow())
        )

    def _evaluate(
        self,
        examples: DataFrame,
        name: str,
        evaluator: ForestEvaluator,
        *extra_cols: str,
    ) -> DataFrame:
        """Add the column `name` by applying `evaluator` to the features and `extra_cols`."""
        ship_library(examples.sparkSession)
        if self._broadcast is None:
            return self._evaluate_in_blocks(examples, name, evaluator)
        forests = self._broadcast

        @F.arrow_udf("array<double>")
        def evaluate(rows: pa.Array) -> pa.Array:
            return _evaluate_forests(
                forests.value, pa.Table.from_struct_array(rows), evaluator
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        return examples.withColumn(
            name, evaluate.asNondeterministic()(F.struct(*_READ, *extra_cols))
        )

    def _evaluate_in_blocks(
        self, examples: DataFrame, name: str, evaluator: ForestEvaluator
    ) -> DataFrame:
        def evaluate(block: pa.Table, splits: pa.Table) -> pa.Table:
            values = _evaluate_forests(
                _group_splits_by_forest(splits), block, evaluator
            )
            return block.drop_columns("_block").append_column(name, values)

        schema = examples.schema.toNullable().add(name, ArrayType(DoubleType()))
        return self._blocks(examples).applyInArrow(evaluate, schema)

    def _blocks(self, examples: DataFrame) -> PandasCogroupedOps:
        """Partition rows by forest into blocks, and cogroup each block with its forest's splits."""
        block_expr = f"monotonically_increasing_id() div {BLOCK_ROWS} AS _block"
        rows = materialize(
            examples.hint("rebalance", "forest").selectExpr("*", block_expr), "examples"
        )
        group_keys = ["forest", "_block"]
        # Materialize so Spark knows this table is small and joins it without shuffling the splits.
        blocks = materialize(rows.select(group_keys).distinct(), "blocks")
        # Traversal never reads `gain`, or `lot` outside node 0. Zero them, as they compress poorly.
        zeroed_cols = {"gain": F.lit(0.0), "lot": F.expr("if(node = 0, lot, 0L)")}
        replicated_splits = skew_join(
            blocks, self.splits.withColumns(zeroed_cols), ["forest"]
        )
        return rows.groupBy(group_keys).cogroup(replicated_splits.groupBy(group_keys))


def _select_training_columns(examples: DataFrame, row_id: str) -> DataFrame:
    return examples.select(
        *_READ, "targets", F.col(row_id).cast("long").alias("row_id")
    )


def _compute_split_sums(rows: pa.Table, splits: pa.Table, seed: int) -> pa.Table:
    """Compute the sums that `rows` add to each split they reach. All must belong to one forest."""
    forest = Splits.from_table(splits)
    row_ids = rows["row_id"].to_numpy()
    sums = forest.routed_sums(
        FeatureBatch.of(rows),
        to_matrix(rows["targets"]),
        lambda trees, indices: bootstrap_weights(seed, trees, row_ids[indices]),
    )
    left, right = sums[::2], sums[1::2]
    columns = [
        splits["forest"],
        forest.trees,
        forest.nodes,
        to_list_array(left),
        to_list_array(right),
    ]
    return pa.table(columns, names=_NODE + _SUMS).filter(left[:, 0] + right[:, 0] > 0)


def _group_indices(forests: pa.ChunkedArray) -> Iterator[tuple[str, np.ndarray]]:
    """Return each distinct forest key with its row indices."""
    encoded = forests.combine_chunks().dictionary_encode("encode")
    codes = encoded.indices.to_numpy()
    indices = np.split(np.argsort(codes, kind="stable"), np.bincount(codes).cumsum())
    return zip(encoded.dictionary.to_pylist(), indices)


def _group_splits_by_forest(splits: pa.Table) -> dict[str, Splits]:
    splits = splits.combine_chunks()
    return {
        name: Splits.from_table(splits.take(indices))
        for name, indices in _group_indices(splits["forest"])
    }


def _evaluate_forests(
    forests: dict[str, Splits], rows: pa.Table, evaluator: ForestEvaluator
) -> pa.Array:
    results = [pa.nulls(1, pa.list_(pa.float64()))]
    result_indices = np.zeros(len(rows), np.int64)
    offset = 1
    for name, indices in _group_indices(rows["forest"]):
        if name in forests:
            values = evaluator(forests[name], rows.take(indices))
            results.append(to_list_array(values))
            result_indices[indices] = np.where(
                np.isnan(values).all(axis=1), 0, offset + np.arange(len(indices))
            )
            offset += len(indices)
    return pa.concat_arrays(results).take(result_indices)
