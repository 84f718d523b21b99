"""Convergence checks for iterative model fitting. Reaching the iteration limit is treated as an error."""

from __future__ import annotations

MAX_ITERATIONS = 1000


class ConvergenceError(RuntimeError):
    """Raised when a model fit reaches its iteration limit."""


def require_convergence(model: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"{model} has not converged after {max_iterations} iterations"
        )
