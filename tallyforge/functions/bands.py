"""Bin numeric values into labels or bin indices. The functions differ in which bin edge is inclusive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike, as_column, first_match
from tallyforge.functions.numeric import quotient, ratio_or_zero

HIGH_RISK_THRESHOLD = 0.7
MEDIUM_RISK_THRESHOLD = 0.4


def assign_tier(
    value: ColumnLike,
    thresholds: Mapping[str, float],
    lowest_tier: str,
    inclusive: bool = True,
) -> Column:
    """Return the label of the highest threshold the value meets (or exceeds, if not ``inclusive``)."""
    value = as_column(value)
    tiers_desc = sorted(thresholds.items(), key=lambda item: -item[1])
    branches = [
        (value >= threshold if inclusive else value > threshold, label)
        for label, threshold in tiers_desc
    ]
    return first_match([*branches, (value.isNotNull(), lowest_tier)])


def risk_tier(
    probability: ColumnLike,
    high: str = "High",
    medium: str = "Medium",
    low: str = "Low",
) -> Column:
    """Map a probability to one of the three standard risk tiers. Lower bounds are inclusive."""
    return assign_tier(
        probability, {high: HIGH_RISK_THRESHOLD, medium: MEDIUM_RISK_THRESHOLD}, low
    )


def assign_band(
    value: ColumnLike,
    edges: Sequence[float],
    labels: Sequence[Any] | None = None,
    include_lowest: bool = False,
) -> Column:
    """Return the label of the ``(lower, upper]`` interval containing the value, or null if out of range."""
    intervals = list(zip(edges, edges[1:]))
    labels = (
        [f"({lower}, {upper}]" for lower, upper in intervals]
        if labels is None
        else labels
    )
    if len(labels) != len(intervals):
        raise ValueError(
            f"{len(edges)} edges need {len(intervals)} labels, got {len(labels)}"
        )
    value = as_column(value)
    meets_lower_bound = value >= edges[0] if include_lowest else value > edges[0]
    return F.when(
        meets_lower_bound,
        first_match(
            [(value <= upper, label) for upper, label in zip(edges[1:], labels)]
        ),
    )


def probability_band(probability: ColumnLike) -> Column:
    """Bin a probability as Low, Medium or High for frequency counts. Upper bounds are inclusive."""
    edges = [0.0, MEDIUM_RISK_THRESHOLD, HIGH_RISK_THRESHOLD, 1.0]
    return assign_band(
        probability, edges, ["Low", "Medium", "High"], include_lowest=True
    )


def count_edges_below(value: ColumnLike, edges: Sequence[float | None]) -> Column:
    """Count the bin edges that are strictly less than the value."""
    return sum(
        ((as_column(value) > F.lit(edge)).cast("int") for edge in edges), F.lit(0)
    )


def width_bin(
    value: ColumnLike, low: Column | float, high: Column | float, num_bins: int
) -> Column:
    """Return the 0-based index of the value's equal-width, right-closed bin, or 0 for a zero-width range."""
    low, high = F.lit(low), F.lit(high)
    scaled = ratio_or_zero(num_bins * (as_column(value) - low), high - low)
    bin_index = F.least(F.greatest(F.ceil(scaled) - 1, F.lit(0)), F.lit(num_bins - 1))
    return F.when(as_column(value).isNotNull(), bin_index.cast("int"))


def rank_bin(row_number: ColumnLike, row_count: ColumnLike, num_bins: int) -> Column:
    """Return the 0-based equal-frequency bin for a 1-based row number out of ``row_count`` rows."""
    return width_bin(row_number, 1, as_column(row_count), num_bins)


def chunk_number(
    row_number: ColumnLike, row_count: ColumnLike, num_chunks: int
) -> Column:
    """Assign a 1-based row number to one of ``num_chunks`` near-equal chunks, larger ones first, like ``ntile``."""
    offset = as_column(row_number) - 1
    base_size = quotient(row_count, num_chunks)
    remainder = as_column(row_count) % num_chunks
    in_large_chunk = offset < remainder * (base_size + 1)
    index = F.when(in_large_chunk, quotient(offset, base_size + 1)).otherwise(
        quotient(offset - remainder, base_size)
    )
    return (index + 1).cast("int")


def chunk_number_from_cuts(
    row_number: ColumnLike, split_points: Sequence[int]
) -> Column:
    """Return the 1-based chunk number for a 1-based row number, starting a new chunk after each split point."""
    return count_edges_below(row_number, split_points) + 1


def trend(
    value: ColumnLike,
    baseline: ColumnLike,
    margin: float,
    up: str,
    down: str,
    flat: str,
) -> Column:
    """Label the value by whether it is above, below or within a relative margin of the baseline."""
    value = as_column(value)
    baseline = as_column(baseline)
    return first_match(
        [
            (value > (1 + margin) * baseline, up),
            (value < (1 - margin) * baseline, down),
        ],
        flat,
    )
