"""Incremental containment between shapes keyed by geometry hash, so that no pair is tested twice.

Whether one outline lies within another depends only on their coordinates. Links between hashes
therefore apply to all duplicates of an outline, regardless of id, and remain valid across runs.
An update tests only pairs that include a new shape. It reads an existing shape only if its stored
bounding box contains, or lies within, that of a new one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when, xxhash64

from tractloom.functions.geometry import has_geometry, ring_sizes
from tractloom.operators.outlines import (
    BBOX_COLUMNS,
    BoundingBoxes,
    Outlines,
    prepare_outlines,
)
from tractloom.operators.skew import broadcast_if_small
from tractloom.operators.spatial_join import bbox_within_pairs, within_pairs
from tractloom.parallel import run_concurrently
from tractloom.storage.scratch import materialize, materialize_and_measure


@dataclass(frozen=True)
class Containment:
    """Bounding boxes per ``shape``, and ``links`` from each ``inner_shape`` to every ``outer_shape`` containing it."""

    inner_boxes: DataFrame
    outer_boxes: DataFrame
    links: DataFrame


def with_shape_digest(rows: DataFrame) -> DataFrame:
    """Add ``shape``, a 128-bit hash of ``geometry``, or null if the geometry is missing."""
    hashes = xxhash64("geometry", ring_sizes()), xxhash64(ring_sizes(), "geometry")
    return rows.withColumn(
        "shape", when(has_geometry(), concat_ws(":", *map(F.hex, hashes)))
    )


def find_containment(inner: DataFrame, outer: DataFrame) -> Containment:
    """Compute containment between the distinct shapes of two DataFrames with ``shape`` and ``geometry`` columns."""
    inner_outlines, outer_outlines = run_concurrently(
        inner.sparkSession,
        partial(_prepare_distinct_outlines, inner),
        partial(_prepare_distinct_outlines, outer),
    )
    return Containment(
        _bounding_boxes(inner_outlines),
        _bounding_boxes(outer_outlines),
        _containment_links(inner_outlines, outer_outlines),
    )


def update_containment(
    previous: Containment, inner: DataFrame, outer: DataFrame
) -> Containment:
    """Return the same result as ``find_containment`` without retesting pairs whose shapes are both in ``previous``."""
    inner_snapshot, outer_snapshot = run_concurrently(
        inner.sparkSession,
        partial(_ShapeSnapshot, inner, previous.inner_boxes),
        partial(_ShapeSnapshot, outer, previous.outer_boxes),
    )
    links = previous.links
    for column, snapshot in (
        ("inner_shape", inner_snapshot),
        ("outer_shape", outer_snapshot),
    ):
        links = links.join(snapshot.kept.attributes(column), column, "left_semi")
    if inner_snapshot.new.n_rows:
        candidates = bbox_within_pairs(
            inner_snapshot.new, outer_snapshot.kept
        ).selectExpr("b_id AS shape")
        links = links.unionByName(
            _containment_links(
                inner_snapshot.new,
                outer_snapshot.outlines(
                    candidates.union(outer_snapshot.new.rows.select("shape"))
                ),
            )
        )
    if outer_snapshot.new.n_rows:
        candidates = bbox_within_pairs(
            inner_snapshot.kept, outer_snapshot.new
        ).selectExpr("a_id AS shape")
        links = links.unionByName(
            _containment_links(inner_snapshot.outlines(candidates), outer_snapshot.new)
        )
    return Containment(
        *(
            _bounding_boxes(side.kept).union(_bounding_boxes(side.new))
            for side in (inner_snapshot, outer_snapshot)
        ),
        links,
    )


class _ShapeSnapshot:
    """A table's current shapes: bounding boxes for those ``kept`` from the previous run, outlines for ``new`` ones."""

    def __init__(self, rows: DataFrame, previous_boxes: DataFrame):
        self._rows = rows
        shapes = materialize(rows.filter(has_geometry()).select("shape"))
        self.kept = BoundingBoxes.of(
            previous_boxes.join(shapes, "shape", "left_semi").withColumn(
                "outline_id", col("shape")
            )
        )
        self.new = self.outlines(shapes.join(previous_boxes, "shape", "left_anti"))

    def outlines(self, shapes: DataFrame) -> Outlines:
        distinct_shapes, metrics = materialize_and_measure(
            shapes.distinct(), n_rows="count(*)"
        )
        return _prepare_distinct_outlines(
            self._rows.join(
                broadcast_if_small(distinct_shapes, metrics["n_rows"]),
                "shape",
                "left_semi",
            )
        )


def _prepare_distinct_outlines(rows: DataFrame) -> Outlines:
    return prepare_outlines(rows.filter(has_geometry()).dropDuplicates(["shape"]))


def _bounding_boxes(boxes: BoundingBoxes) -> DataFrame:
    return boxes.rows.select("shape", *BBOX_COLUMNS, "level")


def _containment_links(inner: Outlines, outer: Outlines) -> DataFrame:
    return (
        within_pairs(inner, outer)
        .join(inner.attributes("a_id", "shape AS inner_shape"), "a_id")
        .join(outer.attributes("b_id", "shape AS outer_shape"), "b_id")
        .select("inner_shape", "outer_shape")
    )
