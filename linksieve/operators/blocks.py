"""Pack training examples into cached array blocks to evaluate many models in a single pass.

Spark distributes the blocks across tasks and sums the partial results. Each model is a column of
coefficients with the intercept last, so every row gets a trailing bias term of weight 1.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.functions.labels import CLASSES, MALICIOUS
from linksieve.operators.learners import Examples
from linksieve.operators.model import LinearModel
from linksieve.sources import files

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of rows to buffer before packing them into one block per fold and class.
_ROWS_PER_BLOCK = 80_000
_MAX_ROWS_PER_TASK = 1_000_000
# Blocks are multiplied in slices that fit in the CPU cache.
_SLICE_ENTRIES = 2048
_SLICE_LINES = 512
# Target margins per model and score range. Range boundaries come from a strided sample.
_MARGINS_PER_RANGE = 500_000
_BOUNDARY_SAMPLE_STRIDE = 200

# Maps signed margins (positive when correct) to each model's total loss and the loss derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
# A sparse matrix with rows grouped by length: (row indices, column indices, weight codes).
_SparseMatrix = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the total logistic loss per model and the derivative at each margin.

    Each factor is at most 2, so the product over a slice cannot overflow and one log is enough.
    """
    factors = 1 + np.exp(-np.abs(margins))
    totals = np.log(factors.prod(axis=0)) - np.minimum(margins, 0).sum(axis=0)
    return totals, np.copysign(1 / factors - 0.5, margins) - 0.5


def hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(1 - margins, 0).sum(axis=0), (margins < 1) * -1.0


class _Block(NamedTuple):
    """Rows of one fold and class, with entries dictionary-encoded as indices into ``weights``."""

    fold: int
    label: int
    n_rows: int
    weights: np.ndarray
    by_row: _SparseMatrix
    by_term: _SparseMatrix


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _group_rows_by_length(
    row_indices: np.ndarray, col_indices: np.ndarray, codes: np.ndarray
) -> _SparseMatrix:
    lengths = _downcast(np.bincount(row_indices))[row_indices]
    order = np.lexsort((row_indices, lengths))
    groups = np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)
    index_grids = (group.reshape(-1, lengths[group[0]]) for group in groups)
    return [
        (row_indices[grid[:, 0]], col_indices[grid], codes[grid])
        for grid in index_grids
    ]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= _ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        folds = table["fold"].to_numpy()
        labels = table["label"].to_numpy()
        for fold, label in sorted(
            set(zip(folds.tolist(), labels.tolist(), strict=True))
        ):
            rows = table.filter((folds == fold) & (labels == label))
            term_lists = rows["terms"].combine_chunks()
            weights = rows["weights"].combine_chunks().flatten().dictionary_encode()
            entries = (
                term_lists.value_parent_indices(),
                term_lists.flatten(),
                weights.indices,
            )
            row_indices, terms, codes = (
                _downcast(column.to_numpy()) for column in entries
            )
            matrices = _group_rows_by_length(
                row_indices, terms, codes
            ), _group_rows_by_length(terms, row_indices, codes)
            block = (
                fold,
                label,
                rows.num_rows,
                weights.dictionary.to_numpy(),
                *matrices,
            )
            yield pa.record_batch(
                [[str(fold)], [pickle.dumps(block)]], ["fold", "block"]
            )


def _unpack_block(payload: bytes) -> _Block:
    return _Block(*pickle.loads(payload))


def _sparse_dense_matmul(
    sparse: _SparseMatrix, weights: np.ndarray, dense: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Multiply a sparse matrix by a dense one, yielding (row indices, result rows) per slice."""
    for row_indices, col_indices, codes in sparse:
        step = min(_SLICE_LINES, math.ceil(_SLICE_ENTRIES / col_indices.shape[1]))
        for start in range(0, len(row_indices), step):
            chunk = slice(start, start + step)
            product = weights.take(codes[chunk, None]) @ dense.take(
                col_indices[chunk], axis=0
            )
            yield row_indices[chunk], product[:, 0]


def _add_gradients(
    block: _Block, loss_fns: Sequence[Loss], models: np.ndarray, gradients: np.ndarray
) -> np.ndarray:
    """Add a block's contribution to ``gradients`` in place and return its loss for each model."""
    sign = 1.0 if block.label == MALICIOUS else -1.0
    offsets = np.cumsum(
        [0, *(len(list(group)) for _, group in groupby(loss_fns))]
    ).tolist()
    totals = np.zeros(len(loss_fns))
    derivatives = np.empty((block.n_rows, len(loss_fns)))
    weights = sign * block.weights
    for rows, margins in _sparse_dense_matmul(block.by_row, weights, models):
        for start, stop in pairwise(offsets):
            total, derivatives[rows, start:stop] = loss_fns[start](
                margins[:, start:stop].copy()
            )
            totals[start:stop] += total
    for terms, contributions in _sparse_dense_matmul(
        block.by_term, weights, derivatives
    ):
        gradients[terms] += contributions
    return totals


def _margins(block: _Block, models: np.ndarray) -> np.ndarray:
    """Compute a block's margins, with one output row per model.

    Terms are summed in index order so that ties match those of the other scoring paths.
    """
    group_margins = [
        sum(
            block.weights[codes[:, i], None] * models[terms[:, i]]
            for i in range(len(terms.T))
        )
        for _, terms, codes in block.by_row
    ]
    return np.concatenate(group_margins).T


def _count_concordant_pairs(runs: pa.Table) -> pa.Table:
    """Count positives, negatives and concordant pairs from one score range's margin counts."""
    margins = [np.frombuffer(run) for run in runs["margins"].to_pylist()]
    counts = np.frombuffer(b"".join(runs["counts"].to_pylist()), np.int32)
    is_malicious = np.repeat(
        runs["label"].to_numpy() == MALICIOUS, [len(run) for run in margins]
    )
    _, ranks = np.unique(np.concatenate(margins), return_inverse=True)
    pos = np.bincount(ranks, counts * is_malicious)
    neg = np.bincount(ranks, counts * ~is_malicious)
    concordant_pairs = (pos * (neg.cumsum() - neg / 2)).sum()
    stats = {
        "pos": [int(pos.sum())],
        "neg": [int(neg.sum())],
        "wins": [concordant_pairs],
    }
    return pa.table({name: runs[name][:1] for name in ("model", "score_range")} | stats)


class LossRequest(NamedTuple):
    """A loss function and coefficients to evaluate on all rows outside the held-out fold."""

    loss: Loss
    held_out: int
    coefficients: np.ndarray


@dataclass(frozen=True, eq=False)
class TrainingBlocks:
    """Packed training examples. ``width`` is the number of coefficients, intercept included."""

    table: DataFrame
    fold_sizes: Mapping[int, int]
    width: int

    @classmethod
    @contextmanager
    def cached(
        cls, examples: Examples, fold_sizes: Mapping[int, int]
    ) -> Iterator[TrainingBlocks]:
        """Pack examples with a ``fold`` column into blocks and cache them on the executors."""
        n_terms = max(1, len(examples.featurizer.terms))
        vector = F.unwrap_udt("features")
        terms = F.coalesce(
            vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
        )
        df = examples.rows.select(
            "fold",
            F.col("label").cast("int"),
            F.array_append(terms, n_terms).alias("terms"),
            F.array_append(vector["values"], 1.0).alias("weights"),
        )
        n_rows = sum(fold_sizes.values())
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_waves = 1 + n_rows // (n_cores * _MAX_ROWS_PER_TASK)
        n_tasks = min(n_waves * n_cores, 1 + n_rows // _ROWS_PER_BLOCK)
        packed = df.mapInArrow(_pack_blocks, "fold string, block binary").repartition(
            n_tasks
        )
        with files.cached(packed.sortWithinPartitions("fold").select("block")) as table:
            yield cls(table, fold_sizes, n_terms + 1)

    def moments(self) -> dict[int, np.ndarray]:
        """Return each fold's sums of weights and squared weights, indexed by label and term."""
        folds, width = list(self.fold_sizes), self.width

        def sum_moments(blocks: Iterable[_Block], folds: list[int]) -> np.ndarray:
            totals = np.zeros((len(folds), 2, len(CLASSES), width))
            for block in blocks:
                sums, sums_of_squares = totals[folds.index(block.fold), :, block.label]
                for terms, _, codes in block.by_term:
                    weights = block.weights.take(codes)
                    sums[terms] += weights.sum(axis=1)
                    sums_of_squares[terms] += np.square(weights).sum(axis=1)
            return totals

        return dict(zip(folds, self._total(sum_moments, folds), strict=True))

    def losses(self, requests: Sequence[LossRequest]) -> list[tuple[float, np.ndarray]]:
        """Compute the total loss and gradient for every request in a single pass."""
        specs = [(request.loss, request.held_out) for request in requests]
        width = self.width

        def sum_losses(
            blocks: Iterable[_Block], coefficients: np.ndarray
        ) -> np.ndarray:
            totals = np.zeros((len(specs), 1 + width))
            for fold, fold_blocks in groupby(blocks, lambda block: block.fold):
                if active := [
                    i for i, (_, held_out) in enumerate(specs) if held_out != fold
                ]:
                    loss_fns = [specs[i][0] for i in active]
                    models = coefficients[active].T.copy()
                    gradients = np.zeros_like(models)
                    for block in fold_blocks:
                        totals[active, 0] += _add_gradients(
                            block, loss_fns, models, gradients
                        )
                    totals[active, 1:] += gradients.T
            return totals

        totals = self._total(
            sum_losses, np.stack([request.coefficients for request in requests])
        )
        return [(total[0], total[1:]) for total in totals]

    def margin_ranges(
        self, model_folds: Sequence[tuple[LinearModel, int]]
    ) -> DataFrame:
        """Score each model on its fold and aggregate the margins for ``curves.auc_from_ranges``.

        The ``model`` column is an index into ``model_folds``. Equal margins are pre-aggregated
        before the shuffle, so ties cause no skew. Range boundaries are approximate and affect only
        the partitioning, never the result.
        """
        models_by_fold = {}
        for fold in {fold for _, fold in model_folds}:
            model_ids = [
                model_id for model_id, pair in enumerate(model_folds) if pair[1] == fold
            ]
            models = np.zeros((self.width, len(model_ids)))
            for column, model_id in zip(models.T, model_ids, strict=True):
                model, _ = model_folds[model_id]
                column[: len(model.coefficients)], column[-1] = (
                    model.coefficients,
                    model.intercept,
                )
            models_by_fold[fold] = model_ids, models

        def score(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[int, int, np.ndarray]]:
            for block in (
                _unpack_block(cell.as_py())
                for batch in batches
                for cell in batch["block"]
            ):
                if block.fold in models_by_fold:
                    model_ids, models = models_by_fold[block.fold]
                    for model_id, margins in zip(
                        model_ids, _margins(block, models), strict=True
                    ):
                        if len(finite_margins := margins[np.isfinite(margins)]):
                            yield model_id, block.label, finite_margins

        def sample_margins(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for model_id, _, margins in score(batches):
                yield pa.record_batch(
                    [[model_id], [margins[::_BOUNDARY_SAMPLE_STRIDE]]],
                    ["model", "margins"],
                )

        n_ranges = 2 + max(self.fold_sizes.values()) // _MARGINS_PER_RANGE
        quantiles = [i / n_ranges for i in range(1, n_ranges)]
        sampled = self.table.mapInArrow(
            sample_margins, "model bigint, margins array<double>"
        )
        by_model = sampled.select(
            "model", F.explode("margins").alias("margin")
        ).groupBy("model")
        boundaries = dict(
            by_model.agg(
                F.percentile_approx("margin", quantiles, 10 * n_ranges)
            ).collect()
        )

        def bucketize_margins(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for model_id, label, margins in score(batches):
                distinct, counts = np.unique(margins, return_counts=True)
                offsets = [
                    0,
                    *np.searchsorted(distinct, boundaries[model_id]),
                    len(distinct),
                ]
                runs = [
                    {
                        "model": model_id,
                        "score_range": score_range,
                        "label": label,
                        "margins": distinct[start:stop].tobytes(),
                        "counts": counts[start:stop].astype(np.int32).tobytes(),
                    }
                    for score_range, (start, stop) in enumerate(pairwise(offsets))
                    if start < stop
                ]
                yield pa.RecordBatch.from_pylist(runs)

        key_schema = "model bigint, score_range bigint"
        return (
            self.table.mapInArrow(
                bucketize_margins,
                f"{key_schema}, label bigint, margins binary, counts binary",
            )
            .groupBy("model", "score_range")
            .applyInArrow(
                _count_concordant_pairs,
                f"{key_schema}, pos bigint, neg bigint, wins double",
            )
        )

    def _total(
        self, partition_fn: Callable[..., np.ndarray], shared_value: object
    ) -> np.ndarray:
        """Broadcast ``shared_value``, run ``partition_fn`` per partition and sum the results."""
        broadcast = self.table.sparkSession.sparkContext.broadcast(shared_value)
        try:
            return self.table.rdd.mapPartitions(
                lambda rows: [
                    partition_fn(
                        (_unpack_block(row.block) for row in rows), broadcast.value
                    )
                ]
            ).treeReduce(np.add)
        finally:
            broadcast.destroy()
