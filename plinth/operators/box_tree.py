"""A bounding-box hierarchy over blocks of points, with batched branch-and-bound search.

Consecutive blocks along a space-filling curve are spatially close, so they are grouped recursively under
parent boxes. Each level is a DataFrame. A search evaluates only the children of the boxes it expands, so
its cost grows with the height of the tree rather than the number of blocks.
"""

import math
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame

from plinth.functions.sql import array, derive_columns, project, aggregate_by
from plinth.sources.scratch import materialize_for_join, stash

FAN_OUT = 8


class BoxTree:
    """One tree per cell, stored as a DataFrame of boxes per level, leaves first. Boxes also bound `filter_cols`."""

    def __init__(
        self,
        levels: Sequence[DataFrame],
        cell: Sequence[str],
        axes: int,
        filter_cols: Sequence[str],
    ):
        self.levels = list(levels)
        self.cell = list(cell)
        self._axes = range(axes)
        self._filtered = filter_cols

    @classmethod
    def over(
        cls,
        points_df: DataFrame,
        cell: Sequence[str],
        axes: int,
        filter_cols: Sequence[str],
        max_blocks: int,
    ) -> Self:
        """Build a tree from points with `position` and `block`. A cell has at most `max_blocks` consecutive block numbers."""
        bounds_exprs = {
            "low": array(f"min(low[{axis}])" for axis in range(axes)),
            "high": array(f"max(high[{axis}])" for axis in range(axes)),
            **{
                f"{name}_{agg}": f"{agg}({name}_{agg})"
                for name in filter_cols
                for agg in ("min", "max")
            },
        }
        point_bounds = {
            f"{name}_{agg}": name for name in filter_cols for agg in ("min", "max")
        }
        boxes_df = project(
            points_df, *cell, "block", low="position", high="position", **point_bounds
        )
        levels = [
            materialize_for_join(
                aggregate_by(boxes_df, [*cell, "block"], **bounds_exprs)
            )
        ]
        while (max_blocks := math.ceil(max_blocks / FAN_OUT)) > 1:
            boxes_df = derive_columns(levels[-1], block=f"block DIV {FAN_OUT}")
            levels.append(
                materialize_for_join(
                    aggregate_by(boxes_df, [*cell, "block"], **bounds_exprs)
                )
            )
        return cls(levels, cell, axes, filter_cols)

    def measure(
        self, candidates_df: DataFrame, searches_df: DataFrame, level: int
    ) -> DataFrame:
        """Compute `squared_gap`, `off_centre` and `in_reach` for each (search_id, cell, block) that matches a box."""
        box_distance_terms = (
            f"pow(greatest(low[{n}] - position[{n}], position[{n}] - high[{n}], 0), 2)"
            for n in self._axes
        )
        centre_distance_terms = (
            f"pow((low[{n}] + high[{n}]) / 2 - position[{n}], 2)" for n in self._axes
        )
        overlap_conditions = (
            f"{name}_from <= {name}_max AND {name}_to >= {name}_min"
            for name in self._filtered
        )
        return project(
            candidates_df.join(searches_df.drop(*self.cell), "search_id").join(
                self.levels[level], [*self.cell, "block"]
            ),
            *candidates_df.columns,
            squared_gap=" + ".join(box_distance_terms),
            off_centre=" + ".join(centre_distance_terms),
            in_reach=" AND ".join(
                ["squared_gap <= squared_reach", *overlap_conditions]
            ),
        )


class TreeTraversal:
    """Top-down traversal state for the (search_id, cell) pairs in `starts`. Each search visits a block at most once."""

    def __init__(self, tree: BoxTree, starts: DataFrame):
        self._tree = tree
        self._key = ["search_id", *tree.cell, "block"]
        self._roots = (
            starts.select("search_id", *tree.cell)
            .join(tree.levels[-1], tree.cell)
            .select(*self._key)
        )
        # The search frontier per level: boxes that have been evaluated but not yet expanded.
        self._waiting: dict[int, DataFrame] = {}

    def next_blocks(self, searches_df: DataFrame, beam_width: int | None) -> DataFrame:
        """Expand each search's `beam_width` nearest boxes per level (all if None) and return the leaf (search_id, cell, block).

        `searches_df` has search_id, position, X_from and X_to for each filter column X, and a `squared_reach`
        that must not increase between calls. Boxes beyond it or outside the ranges are pruned permanently.
        """
        candidates_df, self._roots = self._roots, self._roots.limit(0)
        for level in reversed(range(len(self._tree.levels))):
            boxes_df = self._tree.measure(candidates_df, searches_df, level).filter(
                "in_reach"
            )
            if (deferred_df := self._waiting.pop(level, None)) is not None:
                deferred_df = deferred_df.join(
                    searches_df.select("search_id", "squared_reach"), "search_id"
                )
                boxes_df = boxes_df.union(
                    deferred_df.filter("squared_gap <= squared_reach").select(
                        boxes_df.columns
                    )
                )
            if beam_width:
                order_by = ", ".join(["squared_gap", "off_centre", *self._key[1:]])
                ranked_df = stash(
                    derive_columns(
                        boxes_df,
                        turn=f"row_number() OVER (PARTITION BY search_id ORDER BY {order_by})",
                    )
                )
                boxes_df, self._waiting[level] = ranked_df.filter(
                    f"turn <= {beam_width}"
                ), ranked_df.filter(f"turn > {beam_width}")
            children_expr = f"explode(sequence({FAN_OUT} * block, {FAN_OUT} * block + {FAN_OUT - 1}))"
            candidates_df = project(boxes_df, *self._key[:-1], block=children_expr)
        return boxes_df.select(*self._key)
