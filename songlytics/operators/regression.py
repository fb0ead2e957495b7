"""Linear least squares from sums gathered in one pass."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(rows: DataFrame, inputs: Sequence[str], target: str) -> Column | None:
    """The linear function of ``inputs``, with intercept, that fits ``target`` best; None without rows.

    All means and covariances come from a single aggregation, so only a few numbers
    reach the driver however many rows there are.  Inputs are brought to the same
    scale before solving; a constant one, or one that others determine, does no harm.
    """
    names = [*inputs, target]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = rows.agg(*[F.avg(name) for name in names],
                    *[F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")) for a, b in pairs]).first()
    if sums[0] is None:
        return None
    means, covariance = sums[:len(names)], np.zeros((len(names), len(names)))
    for (a, b), value in zip(pairs, sums[len(names):]):
        covariance[names.index(a), names.index(b)] = covariance[names.index(b), names.index(a)] = value
    spread = np.sqrt(np.diag(covariance))
    # What is left of a constant after rounding counts as constant.
    scale = np.where(spread > 1e-12 * np.abs(means), spread, np.inf)[:-1]
    slopes = np.linalg.lstsq(covariance[:-1, :-1] / scale / scale[:, None], covariance[:-1, -1] / scale,
                             rcond=1e-10)[0] / scale
    fitted = F.lit(float(means[-1]))
    for name, slope, mean in zip(inputs, slopes.tolist(), means):
        fitted += F.lit(slope) * (F.col(name).cast("double") - F.lit(float(mean)))
    return fitted
