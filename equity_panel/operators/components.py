"""Principal components of the daily return panel by distributed subspace iteration.

The panel X (dates x tickers) stays a long table of (ticker, date, value)
with each ticker's mean removed; missing cells count as zero.  Each round
multiplies a k-column basis V (one row per ticker) by X and by X' with two
join-and-aggregate steps (date scores, then ticker loadings), and
re-orthonormalises it from its k x k Gram matrix, the only thing collected.
No dense panel or ticker-by-ticker matrix is formed.  Rounds stop when the
wanted components' variances no longer change.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_panel.session import checkpoint_root


def _orthonormalise(basis: DataFrame, k: int):
    """Orthonormal columns spanning those of ``basis``, and the lengths of its principal axes, longest first."""
    gram_row = basis.agg(*[
        F.sum(F.col("v")[i] * F.col("v")[j]).alias(f"g{i}_{j}") for i in range(k) for j in range(k)
    ]).first()
    gram = np.array([[gram_row[f"g{i}_{j}"] for j in range(k)] for i in range(k)], dtype=float)
    evals, evecs = np.linalg.eigh(gram)
    evals = np.clip(evals, 1e-300, None)
    # V <- V G^{-1/2}: orthonormal columns spanning the same space
    m = evecs @ np.diag(evals ** -0.5) @ evecs.T
    cols = [sum(F.col("v")[i] * float(m[i, j]) for i in range(k)) for j in range(k)]
    return basis.select("ticker", F.array(*cols).alias("v")), np.sqrt(evals[::-1])


def principal_components(returns: DataFrame, k: int = 3, max_rounds: int = 500, oversample: int = 4,
                         tolerance: float = 1e-9) -> DataFrame:
    """Leading ``k`` components: ``component, ticker, loading, variance, variance_share``.

    ``variance`` is the component's eigenvalue of the sample covariance
    (divisor dates - 1); ``variance_share`` its share of total variance.
    Loadings have unit length and a sign chosen so their sum is positive.
    The iteration carries ``oversample`` extra columns, which speeds
    convergence when neighbouring eigenvalues are close.  It ends when no
    wanted variance changes by more than ``tolerance`` of itself in a round,
    and fails if ``max_rounds`` don't get there.
    """
    want = k
    k = k + oversample
    spark = returns.sparkSession
    checkpoint_root(spark)
    r = returns.where(F.col("return_1").isNotNull()).select("ticker", "date", F.col("return_1").alias("x"))
    means = r.groupBy("ticker").agg(F.avg("x").alias("_m"))
    x = r.join(means, "ticker").select("ticker", "date", (F.col("x") - F.col("_m")).alias("x")).checkpoint(eager=True)
    n_dates = x.select("date").distinct().count()
    total = x.agg(F.sum(F.col("x") * F.col("x"))).first()[0] / max(n_dates - 1, 1)
    tickers = x.select("ticker").distinct()
    basis = tickers.select("ticker", F.array(*[
        (F.abs(F.xxhash64("ticker", F.lit(j))) % 1000 / 1000.0 - 0.5) for j in range(k)
    ]).alias("v"))
    basis, _ = _orthonormalise(basis.checkpoint(eager=True), k)
    before = np.zeros(want)
    for _ in range(max_rounds):
        scores = x.join(basis, "ticker").groupBy("date").agg(
            *[F.sum(F.col("x") * F.col("v")[j]).alias(f"s{j}") for j in range(k)]
        )
        loads = x.join(scores, "date").groupBy("ticker").agg(
            *[F.sum(F.col("x") * F.col(f"s{j}")).alias(f"w{j}") for j in range(k)]
        ).select("ticker", F.array(*[F.col(f"w{j}") for j in range(k)]).alias("v"))
        basis, lengths = _orthonormalise(loads.checkpoint(eager=True), k)
        if np.all(np.abs(lengths[:want] - before) <= tolerance * lengths[:want]):
            break
        before = lengths[:want]
    else:
        raise RuntimeError(f"principal components did not converge in {max_rounds} rounds")
    # Rayleigh-Ritz: rotate the basis to the eigenvectors of V' X'X V
    scores = x.join(basis, "ticker").groupBy("date").agg(
        *[F.sum(F.col("x") * F.col("v")[j]).alias(f"s{j}") for j in range(k)]
    )
    proj = scores.agg(*[F.sum(F.col(f"s{i}") * F.col(f"s{j}")).alias(f"p{i}_{j}")
                        for i in range(k) for j in range(k)]).first()
    small = np.array([[proj[f"p{i}_{j}"] for j in range(k)] for i in range(k)], dtype=float)
    evals, evecs = np.linalg.eigh(small)
    order = np.argsort(evals)[::-1]
    rotated = basis.select("ticker", F.array(*[
        sum(F.col("v")[i] * float(evecs[i, j]) for i in range(k)) for j in order
    ]).alias("v"))
    signs = rotated.agg(*[F.sum(F.col("v")[j]).alias(f"t{j}") for j in range(want)]).first()
    order = order[:want]
    variances = [float(evals[j]) / max(n_dates - 1, 1) for j in order]
    rows = [
        F.struct(F.lit(c + 1).alias("component"),
                 (F.col("v")[c] * (1.0 if (signs[f"t{c}"] or 0) >= 0 else -1.0)).alias("loading"),
                 F.lit(variances[c]).alias("variance"),
                 F.lit(variances[c] / total if total else None).cast("double").alias("variance_share"))
        for c in range(want)
    ]
    return rotated.select("ticker", F.inline(F.array(*rows))).select(
        "component", "ticker", "loading", "variance", "variance_share"
    )
