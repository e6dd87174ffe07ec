"""Whitening embeddings: their leading principal components, each scaled to variance 1.

The components are the leading eigenvectors of the covariance matrix, found by
the Jacobi-Davidson method. The matrix itself is never built: each step needs only its
product with a few vectors, and that is a sum over all centred embeddings which Spark
tasks add up. A search space of such vectors grows by corrections to the best
eigenvectors in it. Each correction solves an equation in the space at right angles to
what is already found, with a few MINRES steps. Eigenvectors whose residual has reached
double precision are locked; the search ends when all wanted ones are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.llm.vectors import embeddings, matrix, summed, whole_vectors

SCALE = 1024
COMPONENTS = 8
INNER_STEPS = 4
OUTER_STEPS = 200


def orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of the columns ``new`` at right angles to ``known``, without dependent ones."""
    basis = np.column_stack(known)
    for _ in range(2):  # the second time removes what rounding left
        new = new - basis @ (basis.T @ new)
        sizes = np.linalg.norm(new, axis=0)
        new = new[:, sizes > 1e-300] / sizes[sizes > 1e-300]
        left, values, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, values > 1e-10]
    return new


def minres(product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, one per column, all columns a step at a time."""
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    before, now = np.zeros_like(right), right / np.maximum(beta, tiny)
    solution, older, old = (np.zeros_like(right) for _ in range(3))
    rest, last_beta = beta, np.zeros_like(beta)
    cosines, sines = [np.ones_like(beta)] * 2, [np.zeros_like(beta)] * 2  # rotations of the last two steps
    for _ in range(steps):
        following = product(now) - last_beta * before
        alpha = (now * following).sum(0)
        following -= alpha * now
        beta = np.linalg.norm(following, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        far = sines[0] * last_beta
        near = cosines[1] * cosines[0] * last_beta + sines[1] * alpha
        own = -sines[1] * cosines[0] * last_beta + cosines[1] * alpha
        size = np.maximum(np.hypot(own, beta), tiny)
        cosine, sine = own / size, beta / size
        direction = (now - far * older - near * old) / size
        solution += cosine * rest * direction
        rest = -sine * rest
        before, now = now, following / np.maximum(beta, tiny)
        older, old, last_beta = old, direction, beta
        cosines, sines = [cosines[1], cosine], [sines[1], sine]
    return solution


def leading_eigenvectors(product, size: int, count: int, start_seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a symmetric matrix without negative eigenvalues by a
    matrix of columns; it is called for several columns at a time.
    """
    locked, values = np.zeros((size, 0)), np.zeros(0)
    start = np.random.default_rng(start_seed).standard_normal((size, min(size, count + 2)))
    space = orthonormal(start, locked)
    images = product(space)
    for _ in range(OUTER_STEPS):
        # Rayleigh-Ritz: the eigenvectors of the matrix within the space.
        inner = space.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        wanted = count - len(values)
        residuals = images[:, :wanted] - space[:, :wanted] * ritz[:wanted]
        exact = size * np.finfo(float).eps * max([*values[:1], ritz[0]])
        small = np.linalg.norm(residuals, axis=0) <= exact
        done = wanted if small.all() else int(np.argmin(small))
        locked = np.column_stack([locked, space[:, :done]])
        values = np.r_[values, ritz[:done]]
        if done == wanted:
            break
        space, images, ritz = space[:, done:], images[:, done:], ritz[done:]
        best, aims = space[:, : wanted - done], ritz[: wanted - done]

        def across(columns, best=best, locked=locked):
            """Each column at right angles to the locked vectors and to its own eigenvector."""
            columns = columns - best * (best * columns).sum(0)
            return columns - locked @ (locked.T @ columns)

        def shifted(columns, across=across, aims=aims):
            columns = across(columns)
            return across(product(columns) - aims * columns)

        if space.shape[1] > 8 * count:  # go on with the best part of a large space
            space, images = space[:, : 3 * count], images[:, : 3 * count]
        new = orthonormal(minres(shifted, -across(residuals[:, done:]), INNER_STEPS), locked, space)
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(start_seed + 1).standard_normal((size, count)), locked, space)
        if not new.shape[1]:  # the space is complete, so only rounding is left
            locked, values = np.column_stack([locked, best]), np.r_[values, aims]
            break
        space, images = np.column_stack([space, new]), np.column_stack([images, product(new)])
    else:
        raise ArithmeticError(f"only {len(values)} of {count} eigenvectors reached double precision")
    falling = np.argsort(-values, kind="stable")
    return values[falling], locked[:, falling]


@dataclass
class Whitening:
    """What the transformation needs: counts, exact sums, and the scaled components as columns."""

    number: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Subtract the mean; its whole part first, which is exact."""
        whole = self.sums // self.number
        return (x - whole) - (self.sums - whole * self.number) / self.number

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened vectors; 0 in components along which the vectors don't differ."""
        real = self.variances > len(self.sums) * np.finfo(float).eps * self.variances[:1].sum()
        return self.centred(x) @ self.components * np.where(real, 1 / np.sqrt(np.where(real, self.variances, 1)), 0)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sums of (number * x - sums)^2, exact at any size."""
        far = self.number * x - self.sums
        if np.square(far, dtype=float).sum(1).max() < 2**62:
            return pa.array(np.square(far).sum(1)).cast(pa.decimal128(38, 0))
        return pa.array([int(one) for one in np.square(far.astype(object)).sum(1)], pa.decimal128(38, 0))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all of a table of whole vectors; none without vectors."""
    first = vectors.first()
    if first is None:
        return None
    size = len(first.x) // 4
    sums = summed(vectors, lambda x: np.r_[x.sum(0), len(x)], np.zeros(size + 1, np.int64))
    fitted = Whitening(int(sums[-1]), sums[:-1], np.zeros(0), np.zeros((size, 0)), 0.0)
    spread = summed(vectors, lambda x: np.square(fitted.centred(x)).sum(0), np.zeros(size))
    fitted.total_variance = float(spread.sum()) / fitted.number

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x):
            centred = fitted.centred(x)
            return centred.T @ (centred @ columns)

        return summed(vectors, part, np.zeros(columns.shape)) / fitted.number

    variances, found = leading_eigenvectors(product, size, min(components, size))
    return Whitening(fitted.number, fitted.sums, variances, found, fitted.total_variance)


def whiten(
    rows: DataFrame,
    components: int = COMPONENTS,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per usable vector and component.

    Components count as floor(scale * component); a constant added to all would change nothing. ``deviation`` is the
    vector's exact squared distance from the mean, times n squared; ``explained``
    the component's share of all variance. ``identity_error`` says how far the covariance of
    the whitened vectors is from the identity matrix, over the components with any variance.
    Unusable vectors, such as null ones, are left out; repeated rows all count,
    vectors that don't differ become 0, and no vectors give no rows.
    """
    vectors = whole_vectors(rows, scale, vector_col, vec_id=id_col)
    kinds = {"component": "integer", "n": "long", "deviation": "decimal(38,0)", "whitened": "double", "explained": "double", "identity_error": "double"}
    schema = vectors.drop("x").schema
    for name, kind in kinds.items():
        schema = schema.add(name, kind)
    model = fit_whitening(vectors, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    count = len(model.variances)

    def products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([model.apply(x), np.ones(len(x))])
        return white.T @ white

    sums = summed(vectors, products, np.zeros((count + 1, count + 1))) / model.number
    covariance = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1])
    real = np.diag(covariance) > 0
    error = float(np.abs(covariance - np.eye(count))[np.ix_(real, real)].max(initial=0))
    explained = model.variances / (model.total_variance or 1)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch)
                again = pa.array(np.repeat(np.arange(len(x)), count))
                length = len(again)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(again),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(length, model.number)),
                        model.deviations(x).take(again),
                        pa.array(model.apply(x).ravel()),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(length, error)),
                    ],
                    names=schema.names,
                )

    return vectors.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable embeddings along their eight leading components; a deviation beyond a long is null."""
    return whiten(embeddings(spark, tables_dir)).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
