"""Array expressions for numeric vectors, class probabilities and fixed-length arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike, as_column, holds, evaluate_once
from tallyforge.functions.numeric import is_finite


def is_complete_vector(vector: ColumnLike, dimensions: int) -> Column:
    """Check whether the array has exactly ``dimensions`` elements, all finite."""
    return (F.size(vector) == dimensions) & F.forall(
        vector, lambda value: holds(is_finite(value))
    )


def euclidean_distance(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    squared_diffs = F.zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return F.sqrt(array_sum(squared_diffs))


def array_sum(values: ColumnLike) -> Column:
    """Return the sum of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def normalize_weights(weights: ColumnLike) -> Column:
    """Normalize non-negative weights to sum to 1, falling back to uniform weights if all are 0."""

    def normalize(values: Column) -> Column:
        return F.transform(
            values,
            lambda x: F.coalesce(
                F.try_divide(x, array_sum(values)), 1 / F.size(values)
            ),
        )

    return evaluate_once(weights, normalize)


def padded(values: ColumnLike, length: int, fill_value: object) -> Column:
    """Pad or truncate the array to exactly ``length`` elements."""
    return F.slice(
        F.concat(values, F.array_repeat(F.lit(fill_value), length)), 1, length
    )


def most_likely_class(probabilities: ColumnLike, classes: Column) -> Column:
    """Return the class with the highest probability, choosing the first on ties."""
    return F.element_at(
        classes, F.array_position(probabilities, F.array_max(probabilities)).cast("int")
    )


def top_classes(
    probabilities: ColumnLike, classes: Column, count: int, floor: float
) -> Column:
    """Return up to ``count`` classes with probability above ``floor``, in descending order of probability."""
    pairs = F.zip_with(
        probabilities,
        classes,
        lambda probability, name: F.struct(
            (-probability).alias("rarity"), name.alias("name")
        ),
    )
    ranked = F.sort_array(F.filter(pairs, lambda pair: -pair["rarity"] > floor))
    return F.slice(ranked["name"], 1, count)


def commonest(values: ColumnLike, element_type: str = "string") -> Column:
    """Return the mode of the array, breaking ties by first occurrence, or null for an empty array.

    Sorting makes equal elements adjacent, so they can all be counted in a single pass.
    """
    indexed = F.transform(
        values, lambda item, index: F.struct(item.alias("item"), index.alias("place"))
    )

    def make_run(length: Column, neg_first_index: Column, item: Column) -> Column:
        return F.struct(
            length.alias("length"),
            neg_first_index.alias("earliness"),
            item.alias("item"),
        )

    def update_state(state: Column, entry: Column) -> Column:
        current_run = state["current"]
        extended_run = make_run(
            current_run["length"] + 1, current_run["earliness"], current_run["item"]
        )
        new_run = make_run(F.lit(1), -entry["place"], entry["item"])
        next_run = F.when(entry["item"] == current_run["item"], extended_run).otherwise(
            new_run
        )
        return F.struct(
            next_run.alias("current"),
            F.greatest(state["best"], current_run).alias("best"),
        )

    empty_run = make_run(F.lit(0), F.lit(0), F.lit(None).cast(element_type))
    initial = F.struct(empty_run.alias("current"), empty_run.alias("best"))
    return F.aggregate(
        F.sort_array(indexed),
        initial,
        update_state,
        lambda state: F.greatest(state["best"], state["current"])["item"],
    )


def merge_maps(base: ColumnLike, updates: ColumnLike) -> Column:
    """Merge two maps, with ``updates`` taking precedence on duplicate keys. A null map is treated as empty."""
    base, updates = as_column(base), as_column(updates)
    base_only = F.map_filter(base, lambda key, _: ~F.map_contains_key(updates, key))
    return F.coalesce(F.map_concat(base_only, updates), updates, base)
