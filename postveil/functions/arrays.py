"""Array expression helpers. Functions named ``*_sql`` return SQL fragments for ``let_expr``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def empty_array(element_type: str) -> Column:
    """Return an empty array of the given element type."""
    return F.expr(f"cast(array() AS array<{element_type}>)")


def concat_non_null(*arrays: Column) -> Column:
    """Concatenate arrays, treating null arrays as empty."""
    return F.flatten(F.array_compact(F.array(*arrays)))


def count_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``; return 0 for a null array."""
    return F.coalesce(F.array_size(F.filter(items, predicate)), F.lit(0))


def cumulative_fold_sql(array_sql: str, merge_template: str) -> str:
    """Build SQL for a prefix scan over integers, starting from 0: element ``i`` aggregates the first ``i`` values.

    ``merge_template`` combines the accumulator ``{0}`` with the next value ``{1}``. Appending to an
    array copies it, so long results are built in blocks.
    """

    def fold_sql(values: str, initial: str) -> str:
        next_value = merge_template.format("element_at(done, -1)", "number")
        return f"aggregate({values}, {initial}, (done, number) -> concat(done, array({next_value})))"

    zero = "cast(array(0) AS array<int>)"
    block_sql = fold_sql(
        f"slice({array_sql}, at, {_BLOCK_SIZE})", "slice(blocks, -1, 1)"
    )
    return f"""
        CASE WHEN size({array_sql}) = 1 THEN array(0, {merge_template.format(0, f"{array_sql}[0]")})
             WHEN size({array_sql}) <= {_BLOCK_SIZE} THEN {fold_sql(array_sql, zero)}
             ELSE aggregate(sequence(1, size({array_sql}), {_BLOCK_SIZE}), {zero},
                            (blocks, at) -> concat(blocks, slice({block_sql}, 2, {_BLOCK_SIZE}))) END"""


def flatten_tree_sql(
    root: str, node_type: str, children_sql: str, typical_depth: int, max_depth_sql: str
) -> str:
    """Build SQL that lists a tree's nodes breadth-first; ``children_sql`` returns the children of ``node``.

    Expressions cannot recurse or exit a loop early, so this first traverses ``typical_depth`` levels.
    Only for deeper trees does it evaluate the per-row bound ``max_depth_sql`` and continue that far.
    """
    array_type = f"array<{node_type}>"
    initial = f"cast(struct(array(), array({root})) AS struct<above: {array_type}, current: {array_type}>)"
    descend_sql = f"""
        (tree, pass) -> if(size(tree.current) = 0, tree, struct(
            concat(tree.above, tree.current) AS above,
            flatten(transform(tree.current, node -> {children_sql})) AS current))"""
    return f"""
        aggregate(sequence(0, {typical_depth}), {initial}, {descend_sql}, upper -> if(
            size(upper.current) = 0, upper, aggregate(sequence(0, {max_depth_sql}), upper, {descend_sql})).above)"""
