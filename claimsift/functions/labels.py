"""Labels derived from a claim: its age band and whether it was reported as fraud."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Adjacent intervals with exclusive lower bounds and inclusive upper bounds."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("bands need one more edge than labels")
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError("band edges must increase")


# The customer age groups used in all reports, in years.
AGE_BANDS = Bands(
    edges=(0, 25, 35, 45, 55, 100),
    labels=("<25", "25-35", "35-45", "45-55", "55+"),
)


def band(number: Column, bands: Bands = AGE_BANDS) -> Column:
    """Return the label of the band containing ``number``, or null if it is out of range or NaN."""
    label = F.when(number <= bands.edges[0], None)
    for upper, name in zip(bands.edges[1:], bands.labels):
        label = label.when(number <= upper, name)
    return label


def is_affirmative(verdict: Column) -> Column:
    """Check whether the verdict contains an uppercase ``Y`` or a case-insensitive ``yes``.

    This is a substring match: ``NY`` is affirmative, while ``y``, ``1`` and ``true`` are not.
    The result is never null.
    """
    text = verdict.cast("string")
    # The length check skips the regex for the common single-letter verdicts.
    contains_yes = (F.octet_length(text) >= 3) & text.rlike("(?i)yes")
    return F.coalesce(text.contains("Y") | contains_yes, F.lit(False))
