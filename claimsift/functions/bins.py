"""Equal-width bins for histograms and density grids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EqualBins:
    """``count`` left-closed bins from ``low`` to ``high``. The last bin also includes ``high``."""

    low: float
    high: float
    count: int

    @classmethod
    def spanning(
        cls, min_value: float | None, max_value: float | None, count: int
    ) -> EqualBins:
        """Create bins over an observed range.

        A missing range defaults to [0, 1], and a constant is padded by 0.5 on each side.
        """
        if count < 1:
            raise ValueError("a histogram needs at least one bin")
        if min_value is None or max_value is None:
            return cls(0.0, 1.0, count)
        margin = 0.5 if min_value == max_value else 0.0
        return cls(min_value - margin, max_value + margin, count)

    @property
    def width(self) -> float:
        """The width of each bin."""
        return (self.high - self.low) / self.count

    @property
    def edges(self) -> list[float]:
        """The ``count + 1`` bin edges, ending exactly at ``high``."""
        return [self.low + index * self.width for index in range(self.count)] + [
            self.high
        ]

    def index(self, value: Column) -> Column:
        """Return the zero-based bin index of a double, or null if it is null, NaN or out of range.

        Dividing by the width can round a value across an edge, so the division only finds the
        nearest edge, and a comparison with that edge determines the bin.
        """
        if self.width == 0:
            # The constant is so large that the padding was lost to floating-point rounding.
            return F.when(value == self.high, self.count - 1)
        nearest_edge = F.rint((value - self.low) / self.width)
        is_below = (value < nearest_edge * self.width + self.low).cast("int")
        index = F.least(nearest_edge - is_below, F.lit(self.count - 1)).cast("int")
        return F.when(value.between(self.low, self.high), index)
