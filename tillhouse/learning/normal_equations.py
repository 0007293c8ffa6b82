"""Solve a least-squares problem after Spark has aggregated the rows into a small scatter matrix."""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Singular values of the correlation matrix below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-12


class LeastSquaresFit(NamedTuple):
    """The fitted `slopes`, the `residual` sum of squares, and the `rank` (number of linearly independent terms).

    `scale` standardises each term and is 0 for constant terms. `correlation` and its pseudoinverse, `inverse`, are
    computed on the standardised terms.
    """

    slopes: np.ndarray
    residual: float
    rank: int
    scale: np.ndarray
    correlation: np.ndarray
    inverse: np.ndarray

    def effect(self, contrast: np.ndarray) -> tuple[float, float] | None:
        """Estimate a linear combination of the slopes and its variance per unit of error variance.

        Return None if the contrast is not estimable because of collinearity, or involves only constant terms.
        """
        scaled_contrast = contrast * self.scale
        null_space_component = scaled_contrast - self.correlation @ (
            self.inverse @ scaled_contrast
        )
        if np.linalg.norm(null_space_component) >= 1e-3 * np.linalg.norm(
            scaled_contrast
        ):
            return None
        return self.slopes @ contrast, scaled_contrast @ self.inverse @ scaled_contrast


def solve_normal_equations(scatter: np.ndarray) -> LeastSquaresFit:
    """Regress the last column on the others, given the centred cross-product matrix of all columns."""
    xtx = scatter[:-1, :-1]
    xty = scatter[:-1, -1]
    total_ss = scatter[-1, -1]
    norms = np.sqrt(np.diag(xtx))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    correlation = xtx * np.outer(scale, scale)
    inverse = np.linalg.pinv(correlation, RANK_TOLERANCE, hermitian=True)
    slopes = scale * (inverse @ (scale * xty))
    rank = int(np.rint(np.trace(inverse @ correlation)))
    return LeastSquaresFit(
        slopes, max(total_ss - slopes @ xty, 0.0), rank, scale, correlation, inverse
    )


# Pickle this small module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
