"""Matrix-free solver for a model's normal equations, which may have too many unknowns for a dense matrix."""

from collections.abc import Callable

import numpy as np

TOLERANCE = 1e-13
MAX_ITERATIONS = 2000


class ConvergenceError(ArithmeticError):
    """Raised when an iterative method fails to converge, so its result must not be used."""


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diag: np.ndarray
) -> np.ndarray:
    """Solve ``A @ x = rhs`` for a positive definite matrix ``A`` using preconditioned conjugate gradients.

    ``matvec`` multiplies ``A`` by a vector. ``diag`` approximates its diagonal and is the Jacobi preconditioner.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diag
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(MAX_ITERATIONS):
        if sq_norm <= initial_sq_norm * TOLERANCE**2:
            return solution
        product = matvec(direction)
        if not (curvature := direction @ product) > 0:
            break
        solution = solution + sq_norm / curvature * direction
        residual = residual - sq_norm / curvature * product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diag)
        direction = residual / diag + sq_norm / prev_sq_norm * direction
    raise ConvergenceError(
        f"{len(rhs)} equations were not solved; {sq_norm / initial_sq_norm:.1e} of the error is left"
    )
