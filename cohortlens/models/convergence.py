"""Iteration limits that raise an error when a fit fails to converge."""

from collections.abc import Iterator


class NotConverged(ArithmeticError):
    """Raised when a fit reaches its iteration limit before meeting its tolerance."""


def steps(max_iter: int, fit_name: str) -> Iterator[int]:
    """Yield ``max_iter`` indices, then raise ``NotConverged`` if the loop has not exited."""
    yield from range(max_iter)
    raise NotConverged(f"{fit_name} did not converge in {max_iter} steps.")
