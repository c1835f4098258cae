"""Re-exports of the NumPy helpers shared by the corpus operators and the registry jobs."""

from firmlake.functions.arrays import (
    distinct,
    portions,
    ranges,
    scramble,
    sorting_order,
)

__all__ = ["distinct", "portions", "ranges", "scramble", "sorting_order"]
