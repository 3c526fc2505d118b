"""Encode clipped polygons as Mapbox Vector Tiles (MVT, specification version 2).

Geometries are encoded per feature before repartitioning by tile, so that shuffle carries encoded bytes
instead of coordinates. Both encoding steps are vectorized over Arrow columns, with no Python loop over
features or vertices.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from tractloom.operators.rings import to_list_array
from tractloom.operators.tiling import EXTENT
from tractloom.parallel import task_count

# Each tile is stored in a single row, and Spark limits rows to 2 GB.
MOST_TILE_BYTES = 1 << 30

_TILE_KEYS = ("zoom", "tile_x", "tile_y")

# Constants from the MVT specification: geometry command IDs, the polygon type, and protobuf field numbers.
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_POLYGON = 3
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_STRING, _VALUE_DOUBLE = 1, 3


def encode_tiles(clipped_df: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Encode clipped polygons into one ``(zoom, tile_x, tile_y, n_features, n_vertices, tile)`` row per tile.

    ``clipped_df`` comes from ``cut_into_tiles`` and has a ``layer``, a ``feature_key`` that is unique
    within the layer, and the string or double ``properties`` columns. Features are never dropped: an
    oversized tile fails the job with its coordinates. To fix that, raise the layer's minimum zoom.
    """
    paths_sql = "transform(rings, ring -> flatten(slice(ring, 1, size(ring) - 1)))"
    features_df = (
        clipped_df.groupBy(
            *_TILE_KEYS, "layer", "feature_key", struct(*properties).alias("properties")
        )
        .agg(expr(f"flatten(sort_array(collect_list({paths_sql}))) AS paths"))
        .withColumns(
            {
                "n_vertices": expr("size(flatten(paths)) DIV 2"),
                "outline": _binary_arrow_udf(_encode_geometries)("paths"),
            }
        )
        .drop("paths")
    )
    tile_bytes_sql = f"sum(length(outline) + {16 * len(properties)}) OVER (PARTITION BY {', '.join(_TILE_KEYS)})"
    size_error_sql = f"raise_error(concat('tile ', concat_ws('/', {', '.join(_TILE_KEYS)}), ' is too large for one row'))"
    layers_df = (
        features_df.repartition(task_count(clipped_df.sparkSession), *_TILE_KEYS)
        .withColumn(
            "outline",
            expr(
                f"IF({tile_bytes_sql} > {MOST_TILE_BYTES}, {size_error_sql}, outline)"
            ),
        )
        .groupBy(*_TILE_KEYS, "layer")
        .agg(
            expr(
                "sort_array(collect_list(struct(feature_key, outline, properties))) AS features"
            ),
            expr("sum(n_vertices) AS n_vertices"),
        )
        .withColumn("encoded", _binary_arrow_udf(_encode_layers)("layer", "features"))
    )
    sorted_layers_sql = "transform(sort_array(collect_list(struct(layer, encoded))), one -> one.encoded)"
    return layers_df.groupBy(*_TILE_KEYS).agg(
        expr("int(sum(size(features))) AS n_features"),
        expr("int(sum(n_vertices)) AS n_vertices"),
        expr(
            f"aggregate({sorted_layers_sql}, X'', (tile, layer) -> concat(tile, layer)) AS tile"
        ),
    )


def _binary_arrow_udf(func):
    return arrow_udf(func, "binary")


def _encode_geometries(features: pa.Array) -> pa.Array:
    """Encode flattened rings (x, y, x, y, ...) as MVT geometry commands with zigzag-encoded deltas."""
    rings = features.flatten()
    n_rings = features.value_lengths().to_numpy()
    n_points = rings.value_lengths().to_numpy() // 2
    points = rings.flatten().to_numpy().astype(np.int64).reshape(-1, 2)
    ring_starts = np.cumsum(n_points) - n_points
    feature_starts = ring_starts[np.cumsum(n_rings) - n_rings]
    deltas = np.diff(points, axis=0, prepend=0)
    deltas[feature_starts] = points[feature_starts]
    command_offsets = 2 * np.column_stack(
        [ring_starts, ring_starts + 1, ring_starts + n_points]
    )
    commands = np.broadcast_arrays(
        _MOVE_TO | 1 << 3, _LINE_TO | (n_points - 1) << 3, _CLOSE_PATH | 1 << 3
    )
    stream = np.insert(
        (deltas << 1 ^ deltas >> 63).ravel(),
        command_offsets.ravel(),
        np.column_stack(commands).ravel(),
    )
    return _joined(
        _encode_varints(stream),
        2 * np.diff(feature_starts, append=len(points)) + 3 * n_rings,
    )


def _encode_layers(names: pa.Array, layers: pa.Array) -> pa.Array:
    """Encode each layer as a protobuf message, with property values dictionary-encoded per layer."""
    features = layers.flatten()
    n_features = layers.value_lengths().to_numpy()
    properties = pc.struct_field(features, "properties")
    values_by_key = pa.concat_arrays(
        [_encode_values(column) for column in properties.flatten()]
    )
    feature_idx, key_idx = np.nonzero(
        values_by_key.is_valid()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(features))
        .T
    )
    values = values_by_key.take(key_idx * len(features) + feature_idx)
    layer_idx = np.repeat(np.arange(len(layers)), n_features)[feature_idx]
    rank = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)
    _, distinct_idx, value_idx = np.unique(
        layer_idx << 32 | rank, return_index=True, return_inverse=True
    )
    n_values = np.bincount(layer_idx[distinct_idx], minlength=len(layers))
    tags = _concat(
        _encode_varints(key_idx),
        _encode_varints(value_idx - (np.cumsum(n_values) - n_values)[layer_idx]),
    )
    feature_messages = _concat(
        _encode_length_delimited_field(
            _FEATURE_TAGS,
            _joined(tags, np.bincount(feature_idx, minlength=len(features))),
        ),
        _encode_varint_field(_FEATURE_TYPE, _POLYGON),
        _encode_length_delimited_field(
            _FEATURE_GEOMETRY, pc.struct_field(features, "outline")
        ),
    )
    layer_fields = (
        _encode_varint_field(_LAYER_VERSION, 2),
        _encode_length_delimited_field(_LAYER_NAME, names),
        _joined(
            _encode_length_delimited_field(_LAYER_FEATURE, feature_messages), n_features
        ),
        b"".join(
            _encode_length_delimited_field(
                _LAYER_KEY, pa.array(properties.type.names)
            ).to_pylist()
        ),
        _joined(
            _encode_length_delimited_field(_LAYER_VALUE, values.take(distinct_idx)),
            n_values,
        ),
        _encode_varint_field(_LAYER_EXTENT, EXTENT),
    )
    return _encode_length_delimited_field(_TILE_LAYER, _concat(*layer_fields))


def _encode_values(column: pa.Array) -> pa.Array:
    if pa.types.is_floating(column.type):
        return _concat(
            bytes([_VALUE_DOUBLE << 3 | 1]), column.view(pa.binary(8)).cast(pa.binary())
        )
    return pc.if_else(
        column.is_valid(),
        _encode_length_delimited_field(_VALUE_STRING, column.fill_null("")),
        None,
    )


def _encode_varints(values: Sequence[int] | np.ndarray | pa.Array) -> pa.Array:
    """Encode 32-bit integers as protobuf varints: little-endian 7-bit groups, each with a continuation bit."""
    groups = np.asarray(values, np.uint32)[:, None] >> np.arange(0, 32, 7, np.uint32)
    byte_mask = (groups > 0) | (np.arange(5) == 0)
    encoded = np.where(groups > 0x7F, groups | 0x80, groups).astype(np.uint8)[byte_mask]
    offsets = np.append(0, np.cumsum(byte_mask.sum(axis=1))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(groups), [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    )


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _joined(items: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(items, group_sizes), b"")


def _encode_varint_field(field_number: int, value: int) -> bytes:
    return b"".join(_encode_varints([field_number << 3, value]).to_pylist())


def _encode_length_delimited_field(field_number: int, payload: pa.Array) -> pa.Array:
    return _concat(
        bytes([field_number << 3 | 2]),
        _encode_varints(pc.binary_length(payload)),
        payload.cast(pa.binary()),
    )
