"""Alternating least squares (ALS) kernels that operate on one shard of ratings or one group of partial sums.

An entity's factor vector is stored in ``features``. Its partial ``sums`` are serialized as raw doubles, which Spark
only has to copy. If an entity has very few ratings in a shard, their fixed-side vectors and scores are serialized
instead, which is more compact.

For implicit feedback, additional rows have a ``gram`` value and a null entity. They sum to the Gram matrix of all
vectors on one side, which accounts for the unrated pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreblock.kernels.systems import solve, to_lists, to_matrix, triangle_size

_SUBNET_BATCH_SIZE = 1 << 13
_RATING_BATCH_SIZE = 1 << 16


class ShardKernel(NamedTuple):
    """Per-shard ALS operations. ``by`` lists the model key columns. ``penalty`` is a number or one of those columns."""

    by: list[str]
    rank: int
    penalty: float | str
    penalty_per_rating: bool
    implicit: bool

    def pack(self, ratings: pa.Table) -> pa.Table:
        """Serialize a shard into a single row, so that rereading it in each iteration costs one copy of its bytes.

        Ratings are stored contiguously by subnet, so that subnets can be fitted in batches.
        """
        encoded_ids = {
            side: ratings[side].combine_chunks().dictionary_encode()
            for side in ("victim_id", "subnet")
        }
        batch = pa.record_batch(
            encoded_ids | {"score": ratings["score"].combine_chunks()}
        )
        batch = batch.take(pc.sort_indices(encoded_ids["subnet"].indices))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write(batch)
        shard = ratings.select([*self.by, "shard"]).slice(0, 1)
        return shard.append_column("ratings", pa.array([sink.getvalue().to_pybytes()]))

    def partial_sums(
        self, shard: pa.Table, fixed_factors: pa.Table, fixed_side: str, side: str
    ) -> pa.Table:
        """Compute the shard's contribution to the normal equations of ``side``, given the fixed side's factors."""
        ratings = _deserialize_ratings(shard)
        sums = self._encoded_sums(
            ratings, side, fixed_side, self._aligned(ratings, fixed_side, fixed_factors)
        )
        return self._addressed_sums(shard, ratings, side, sums, 0.0)

    def subnet_vectors(self, shard: pa.Table, victim_factors: pa.Table) -> pa.Table:
        """Solve for the subnet factors. The shard must contain all ratings for its subnets."""
        ratings = _deserialize_ratings(shard)
        subnet_factors = self._fit_subnets(shard, ratings, victim_factors)
        return self._addressed(
            shard,
            {
                "subnet": ratings["subnet"].dictionary,
                "features": to_lists(subnet_factors),
            },
        )

    def victim_sums(self, shard: pa.Table, victim_factors: pa.Table) -> pa.Table:
        """Fuse :meth:`subnet_vectors` and the victim-side :meth:`partial_sums` to avoid a shuffle between them.

        The ``subnet_squares`` column sums to the total squared norm of the subnet factors.
        """
        ratings = _deserialize_ratings(shard)
        subnet_factors = self._fit_subnets(shard, ratings, victim_factors)
        sums = self._encoded_sums(ratings, "victim_id", "subnet", subnet_factors)
        result = self._addressed_sums(
            shard, ratings, "victim_id", sums, np.square(subnet_factors).sum()
        )
        return self._with_gram(result, subnet_factors)

    def combine(self, partial_sums: pa.Table, side: str) -> pa.Table:
        """Aggregate each entity's partial sums, solve for its vector and return it on each of its input rows.

        A row's ``gain`` is its share of the reduction in the objective, relative to a zero vector.
        Its ``squares`` value is its share of the vector's squared norm.
        """
        entity_rows = partial_sums.filter(partial_sums[side].is_valid())
        entity_idx = (
            entity_rows[side]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.intp)
        )
        terms = self._decoded_sums(entity_rows["sums"])
        sums = np.column_stack([np.bincount(entity_idx, term) for term in terms.T])
        factors = self._solve(partial_sums, sums, self._gram(partial_sums))
        gains = (factors[entity_idx] * terms[:, -self.rank - 1 : -1]).sum(axis=1)
        result = entity_rows.drop_columns("sums").append_column(
            "features", to_lists(factors[entity_idx])
        )
        squares = (
            np.square(factors).sum(axis=1)[entity_idx]
            * terms[:, -1]
            / sums[entity_idx, -1]
        )
        result = result.append_column("gain", pa.array(gains)).append_column(
            "squares", pa.array(squares)
        )
        return self._with_gram(result, factors)

    def _fit_subnets(
        self, shard: pa.Table, ratings: pa.RecordBatch, victim_factors: pa.Table
    ) -> np.ndarray:
        subnet_idx, victim_idx, scores = _ratings_to_numpy(
            ratings, "subnet", "victim_id"
        )
        fixed_factors = np.ascontiguousarray(
            self._aligned(ratings, "victim_id", victim_factors).T
        )
        gram = self._gram(victim_factors)
        factors = np.empty((len(ratings["subnet"].dictionary), self.rank))
        for start in range(0, len(factors), _SUBNET_BATCH_SIZE):
            batch = factors[start : start + _SUBNET_BATCH_SIZE]
            rows = slice(*subnet_idx.searchsorted([start, start + len(batch)]))
            terms = self._terms(
                subnet_idx[rows] - start,
                fixed_factors.take(victim_idx[rows], axis=1),
                scores[rows],
                len(batch),
            )
            batch[:] = self._solve(shard, np.column_stack(list(terms)), gram)
        return factors

    def _aligned(
        self, ratings: pa.RecordBatch, side: str, factors: pa.Table
    ) -> np.ndarray:
        indices = pc.index_in(ratings[side].dictionary, factors[side].combine_chunks())
        return to_matrix(factors["features"].take(indices), self.rank)

    def _sums(
        self,
        ratings: pa.RecordBatch,
        side: str,
        fixed_side: str,
        fixed_factors: np.ndarray,
    ) -> np.ndarray:
        """Return the unregularized normal equations for each entity of ``side``, followed by its rating count."""
        entity_idx, fixed_idx, scores = _ratings_to_numpy(ratings, side, fixed_side)
        num_entities = len(ratings[side].dictionary)
        fixed_factors = np.ascontiguousarray(fixed_factors.T)
        sums = np.zeros((partial_sums_width(self.rank), num_entities))
        batch_size = max(_RATING_BATCH_SIZE, num_entities)
        for start in range(0, len(ratings), batch_size):
            rows = slice(start, start + batch_size)
            terms = self._terms(
                entity_idx[rows],
                fixed_factors.take(fixed_idx[rows], axis=1),
                scores[rows],
                num_entities,
            )
            for total, term in zip(sums, terms):
                total += term
        return sums.T

    def _encoded_sums(
        self,
        ratings: pa.RecordBatch,
        side: str,
        fixed_side: str,
        fixed_factors: np.ndarray,
    ) -> pa.Array:
        """Encode each entity of ``side`` as its :meth:`_sums` or raw (vector, score) pairs, whichever is smaller."""
        entity_idx, fixed_idx, scores = _ratings_to_numpy(ratings, side, fixed_side)
        sums = self._sums(ratings, side, fixed_side, fixed_factors)
        width = partial_sums_width(self.rank)
        lengths = np.minimum(sums[:, -1].astype(np.int64) * (self.rank + 1), width)
        is_summed = lengths == width
        raw_idx = np.flatnonzero(~is_summed[entity_idx])
        raw_idx = raw_idx[entity_idx[raw_idx].argsort(kind="stable")]
        values = np.empty(lengths.sum())
        sums_mask = np.repeat(is_summed, lengths)
        values[sums_mask] = sums[is_summed].ravel()
        values[~sums_mask] = np.column_stack(
            [fixed_factors[fixed_idx[raw_idx]], scores[raw_idx]]
        ).ravel()
        return _to_bytes(values, lengths)

    def _decoded_sums(self, encoded: pa.ChunkedArray) -> np.ndarray:
        """Decode each value from :meth:`_encoded_sums` into a row of :meth:`_sums`."""
        values = np.frombuffer(b"".join(encoded.to_numpy()))
        width = partial_sums_width(self.rank)
        lengths = (
            pc.binary_length(encoded).to_numpy().astype(np.intp) // values.itemsize
        )
        is_summed = lengths == width
        sums_mask = np.repeat(is_summed, lengths)
        counts = lengths[~is_summed] // (self.rank + 1)
        raw_pairs = values[~sums_mask].reshape(-1, self.rank + 1).T
        entity_idx = np.repeat(np.arange(len(counts)), counts)
        sums = np.empty((len(lengths), width))
        sums[is_summed] = values[sums_mask].reshape(-1, width)
        sums[~is_summed] = np.column_stack(
            list(self._terms(entity_idx, raw_pairs[:-1], raw_pairs[-1], len(counts)))
        )
        return sums

    def _terms(
        self,
        entity_idx: np.ndarray,
        x: np.ndarray,
        scores: np.ndarray,
        num_entities: int,
    ) -> Iterator[np.ndarray]:
        """Yield the columns of :meth:`_sums` for a batch of ratings. ``x`` holds each rating's fixed-side vector."""
        weighted, target = (x * scores, scores + 1) if self.implicit else (x, scores)
        yield from (
            np.bincount(entity_idx, weighted[i] * x[j], num_entities)
            for i, j in zip(*np.triu_indices(self.rank))
        )
        yield from (np.bincount(entity_idx, target * row, num_entities) for row in x)
        yield np.bincount(entity_idx, minlength=num_entities)

    def _solve(self, model: pa.Table, sums: np.ndarray, gram: np.ndarray) -> np.ndarray:
        upper_triangles, rhs, counts = np.split(sums, [-self.rank - 1, -1], axis=1)
        penalty = (
            model[self.penalty][0].as_py()
            if isinstance(self.penalty, str)
            else self.penalty
        )
        ridge = penalty * np.eye(self.rank)[np.triu_indices(self.rank)]
        return solve(
            upper_triangles
            + gram
            + (ridge * counts if self.penalty_per_rating else ridge),
            rhs,
        )

    def _gram(self, table: pa.Table) -> np.ndarray:
        return to_matrix(table["gram"].drop_null(), triangle_size(self.rank)).sum(
            axis=0
        )

    def _with_gram(self, table: pa.Table, factors: np.ndarray) -> pa.Table:
        if not self.implicit or not len(factors):
            return table
        gram = np.einsum("ni,nj->ij", factors, factors)[np.triu_indices(self.rank)]
        gram_row = (
            table.select(self.by)
            .slice(0, 1)
            .append_column("gram", to_lists(gram[None]))
        )
        return pa.concat_tables([table, gram_row], promote_options="default")

    def _addressed_sums(
        self,
        shard: pa.Table,
        ratings: pa.RecordBatch,
        side: str,
        sums: pa.Array,
        subnet_squares: float,
    ) -> pa.Table:
        squares_per_row = pa.array(np.full(len(sums), subnet_squares / len(sums)))
        columns = {
            side: ratings[side].dictionary,
            "sums": sums,
            "subnet_squares": squares_per_row,
        }
        return self._addressed(shard, columns)

    def _addressed(self, shard: pa.Table, columns: dict[str, pa.Array]) -> pa.Table:
        num_rows = len(next(iter(columns.values())))
        key_columns = {
            name: pa.repeat(shard[name][0], num_rows) for name in (*self.by, "shard")
        }
        return pa.table(
            key_columns | columns | {"gram": pa.nulls(num_rows, pa.list_(pa.float64()))}
        )


def partial_sums_width(rank: int) -> int:
    """Return the number of doubles in an entity's ``sums``."""
    return triangle_size(rank) + rank + 1


def _ratings_to_numpy(ratings: pa.RecordBatch, *sides: str) -> tuple[np.ndarray, ...]:
    return (
        *(ratings[side].indices.to_numpy().astype(np.intp) for side in sides),
        ratings["score"].to_numpy(),
    )


def _to_bytes(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)) * values.itemsize
    binary_array = pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
    return binary_array.cast(pa.binary())


def _deserialize_ratings(shard: pa.Table) -> pa.RecordBatch:
    return pa.ipc.open_stream(shard["ratings"][0].as_buffer()).read_next_batch()
