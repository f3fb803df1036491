"""Linear effects within groups, by least squares over any number of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.storage import materialize

SAME_DIRECTION = 1e-9  # share of its variance that a driver must have to itself


def within_group_effects(rows: DataFrame, group: str, target: str, drivers: list[str]) -> DataFrame:
    """One row per driver: its ``effect`` on ``target`` with all other drivers
    equal, the ``std_error`` and ``n_rows``, from rows without NULL or NaN.

    Each group's own mean is taken off target and drivers first, so whatever
    stays the same in a group explains nothing. Rows become one table of sums of
    products, added up where they are read; its size depends on the drivers alone.
    A driver that never varies within a group has NULLs; all have, if the others
    still leave more than one solution.
    """
    columns = [*drivers, target]
    usable = materialize(rows.sparkSession, rows.select(group, *[F.col(c).cast("double").alias(c) for c in columns]).dropna(subset=columns))
    means = usable.groupBy(group).agg(
        *[F.avg(c).alias(f"{c}_mean") for c in columns], *[(F.min(c) != F.max(c)).alias(f"{c}_varies") for c in columns]
    )
    # A column that is constant in its group differs from its mean by nothing, not by a rounding error.
    centred = usable.join(means, group).select(*[F.when(F.col(f"{c}_varies"), F.col(c) - F.col(f"{c}_mean")).otherwise(0.0).alias(c) for c in columns])
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = centred.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(F.col(columns[i]) * F.col(columns[j])), F.lit(0.0)) for i, j in pairs]).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums[1:]):
        products[i, j] = products[j, i] = value
    effects, errors = least_squares(products, sums[0] - means.count())
    found = [(d, e, s, sums[0]) for d, e, s in zip(drivers, effects, errors)]
    return rows.sparkSession.createDataFrame(found, "driver string, effect double, std_error double, n_rows long")


def least_squares(products: np.ndarray, degrees: int) -> tuple[list[float | None], list[float | None]]:
    """Coefficients and standard errors from the sums of products of all drivers
    and, last, the target. ``degrees`` are those left without any driver."""
    n = len(products) - 1
    fitted = np.flatnonzero(np.diag(products)[:n] > 0)
    scale = np.sqrt(np.diag(products)[fitted])
    shared = products[np.ix_(fitted, fitted)] / np.outer(scale, scale)
    effects, errors = [None] * n, [None] * n
    if len(fitted) == 0 or np.linalg.eigvalsh(shared)[0] < SAME_DIRECTION:
        return effects, errors
    inverse = np.linalg.inv(shared) / np.outer(scale, scale)
    found = inverse @ products[fitted, n]
    left = degrees - len(fitted)
    unexplained = max(products[n, n] - found @ products[fitted, n], 0)
    for i, at in enumerate(fitted):
        effects[at] = float(found[i])
        errors[at] = float(np.sqrt(unexplained / left * inverse[i, i])) if left > 0 else None
    return effects, errors
