"""Whitening of embeddings: projections on their main components, scaled to variance one.

The components are the leading eigenvectors of the vectors' covariance V. They are
found by Chebyshev-filtered subspace iteration. V is never formed: a pass over the
stored vectors multiplies it with a block of BLOCK directions, each task summing
its own centred rows. A polynomial of V, built up by the three-term recurrence of
Chebyshev, keeps directions inside an interval of unwanted eigenvalues small and
blows up those above. The block is then made orthogonal (QR) and turned towards the
eigenvectors of V within it (Rayleigh-Ritz), and the interval is set anew. This
goes on until a pass certifies the components: V times each must be a multiple of
it, up to TOLERANCE.

The driver holds a few numbers per dimension, however many vectors there are.

Vectors take part as whole numbers, floor(1024 * entry) + 100000, so sums over
them are exact. Rows whose vector is null or empty, or holds null or non-finite
entries, are dropped. A vector shorter than others counts as 0 in its missing
entries. Entries beyond 2**40 count as 2**40. Components with less than LEAST_SHARE
of the first one's variance are left out, as double precision can't tell them from
none; vectors that are all equal give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.session import materialize

COMPONENTS = 8
#: Directions filtered together, and passes between two turns of the block.
BLOCK, DEGREE = 32, 6
TOLERANCE = 1e-13
MAX_TURNS = 500
LEAST_SHARE = 1e-10

_SHIFT = 100_000
_PACK_BYTES = 1 << 20


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors of one length packed together, with the sums of their dimensions."""
    for batch in batches:
        ids, vectors = batch.columns
        sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
        entries = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)  # null entries become NaN
        bad = np.append(0, np.cumsum(~np.isfinite(entries)))
        at = np.append(0, np.cumsum(sizes))
        usable = (sizes > 0) & (np.diff(bad[at]) == 0)
        for size in np.unique(sizes[usable]):
            rows = np.flatnonzero(usable & (sizes == size))
            for some in np.array_split(rows, -(-len(rows) * size * 8 // _PACK_BYTES)):
                x = entries[at[some][:, None] + np.arange(size)]
                x = np.floor(1024 * np.clip(x, -(2.0**40), 2.0**40)).astype(np.int64) + _SHIFT
                lists = [pa.ListArray.from_arrays([0, len(a)], a) for a in (ids.take(pa.array(some)), pa.array(x.sum(0)))]
                yield pa.record_batch([*lists, pa.array([x.tobytes()], pa.binary())], ["ids", "sums", "x"])


@dataclass
class Fit:
    """Number of vectors, the sum of each dimension, and the packed vectors."""

    n: int
    sums: np.ndarray
    packed: DataFrame

    def rows(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Ids and whole-number vectors of each pack."""
        for ids, x in zip(batch["ids"], batch["x"]):
            x = np.frombuffer(x.as_buffer(), np.int64).reshape(len(ids), -1)
            yield ids.values, np.pad(x, ((0, 0), (0, len(self.sums) - x.shape[1])), constant_values=_SHIFT)


def fit_vectors(vectors: DataFrame, id_column: str, column: str) -> Fit:
    rows = vectors.select(F.col(id_column).cast("bigint"), F.col(column).cast("array<double>"))
    packed = materialize(rows.mapInArrow(_packed, "ids array<bigint>, sums array<bigint>, x binary"))
    by_dimension = packed.select(F.size("ids").alias("n"), F.posexplode("sums").alias("dimension", "sum")).groupBy("dimension")
    found = by_dimension.agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).orderBy("dimension").toArrow()
    n = found["n"].to_numpy()
    total = int(n[0]) if len(n) else 0
    return Fit(total, found["sum"].to_numpy() + (total - n) * _SHIFT, packed)


def covariance_times(fit: Fit, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """V times each column of `directions`, and the diagonal of V, in one pass over the vectors."""
    n, mean, size = fit.n, fit.sums / fit.n, directions.shape[1] + 1
    names = [f"c{i}" for i in range(size)]
    plain = Fit(n, fit.sums, None)  # tasks need no DataFrame

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), size))
        for batch in batches:
            for _, x in plain.rows(batch):
                x = x - mean
                total[:, :-1] += x.T @ (x @ directions)
                total[:, -1] += np.einsum("ij,ij->j", x, x)
        yield pa.record_batch([pa.array(np.arange(len(mean))), *map(pa.array, np.ascontiguousarray(total.T))], ["dimension", *names])

    parts = fit.packed.select("ids", "x").mapInArrow(multiply, ", ".join(["dimension bigint", *[f"{c} double" for c in names]]))
    rows = parts.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in names]).toArrow().sort_by("dimension")
    found = np.stack([rows[c].to_numpy() for c in names], 1) / n
    return found[:, :-1], found[:, -1]


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of V times the block, small for eigenvalues in [low, cut] and scaled to 1 at `top`."""
    centre, half = (cut + low) / 2, (cut - low) / 2
    first = scale = half / (top - centre)
    before, now = block, (product - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - centre * now) * (2 * following / half) - before * (scale * following)
        scale = following
    return now


def main_components(times: Callable[[np.ndarray], np.ndarray], dimensions: int, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leading eigenvalues of V, their unit eigenvectors as columns, and V times these.

    times: multiplies V with a block of columns. The last product certifies the result.
    """
    wanted, size = min(components, dimensions), min(max(BLOCK, 2 * components), dimensions)
    block, low = np.linalg.qr(np.random.default_rng(1).standard_normal((dimensions, size)))[0], np.inf
    for _ in range(MAX_TURNS):
        product = times(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        if np.linalg.norm(product - block * values, axis=0)[:wanted].max() <= TOLERANCE * values[0]:
            has_variance = values[:wanted] > LEAST_SHARE * values[0]
            return tuple(x[..., :wanted][..., has_variance] for x in (values, block, product))
        low = min(low, values[-1])
        block = np.linalg.qr(_filtered(times, block, product, low, values[(wanted + size) // 2], values[0]))[0]
    raise ArithmeticError(f"the components have not settled after {MAX_TURNS} turns")


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each usable vector on each of the main components, numbered from 1 by falling variance.

    Returns the id column, component, n (vectors fitted), deviation (sum over the
    dimensions of (n * x - S)**2 for the whole-number vector x and the sums S; null
    beyond a long), whitened, explained (the component's share of all variance) and
    identity_error (largest entry by which the covariance of `whitened` differs from
    the identity).
    """
    fit = fit_vectors(vectors, id_column, column)
    schema = f"`{id_column}` bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    spread = covariance_times(fit, np.zeros((len(fit.sums), 0)))[1].sum() if fit.n else 0.0
    if spread == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    values, found, product = main_components(lambda block: covariance_times(fit, block)[0], len(fit.sums), components)
    scaled, count = found / np.sqrt(values), len(values)
    error = float(np.abs(scaled.T @ (product / np.sqrt(values)) - np.eye(count)).max())
    n, sums, plain = fit.n, fit.sums, Fit(fit.n, fit.sums, None)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in plain.rows(batch):
                far = n * x - sums  # sums of squares wrap around a long, which leaves those that fit exact
                fits = (far.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((far * far).sum(1), mask=~fits)
                each = pa.array(np.repeat(np.arange(len(ids)), count))
                yield pa.record_batch([
                    ids.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(ids))), pa.array(np.full(len(each), n)),
                    deviation.take(each), pa.array(((x - sums / n) @ scaled).ravel()), pa.array(np.tile(values / spread, len(ids))),
                    pa.array(np.full(len(each), error)),
                ], [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return fit.packed.select("ids", "x").mapInArrow(project, schema)
