"""Threshold comparisons and binning into labelled bands.

Scores are sums of many doubles, so floating-point error can push a value across a threshold. All comparisons here
treat a value within `TOLERANCE` of the threshold as equal to it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import count_if, get, lit

from spotgauge.functions.numeric import ColumnOrName, sum_columns, as_column

TOLERANCE = 1e-9


def is_below(value: ColumnOrName, edge: Column | float) -> Column:
    return as_column(value) < edge - TOLERANCE


def is_at_most(value: ColumnOrName, edge: Column | float) -> Column:
    return as_column(value) <= edge + TOLERANCE


def at_least(value: ColumnOrName, edge: Column | float) -> Column:
    return as_column(value) >= edge - TOLERANCE


def above(value: ColumnOrName, edge: Column | float) -> Column:
    return as_column(value) > edge + TOLERANCE


def label_at(labels: Sequence[str], index: Column) -> Column:
    """Return the label at a zero-based index, or null if the index is out of bounds."""
    return get(lit(list(labels)), index)


@dataclass(frozen=True)
class Bands:
    """Ascending bin edges that define `len(edges) + 1` labelled bands.

    A value equal to an edge falls in the upper band, or in the lower band if `right_closed` is set.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    right_closed: bool = False

    def index(self, value: ColumnOrName) -> Column:
        """Return the zero-based index of the value's band, or null for a null value."""
        exceeds_edge = above if self.right_closed else at_least
        return sum_columns(exceeds_edge(value, edge).cast("int") for edge in self.edges)

    def label(self, value: ColumnOrName) -> Column:
        return label_at(self.labels, self.index(value))

    def counts(self, value: ColumnOrName, suffix: str) -> list[Column]:
        """Return one count aggregate per band, aliased as its label plus `suffix`."""
        index = self.index(value)
        return [
            count_if(index == position).alias(label + suffix)
            for position, label in enumerate(self.labels)
        ]
