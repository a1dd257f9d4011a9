"""Process Arrow batches of shapes in slices with a bounded number of points.

Spark limits batches by row count, but the NumPy arrays built from them grow with the point count.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.shapes import SHAPE_TYPE

_MAX_SHAPES_PER_SLICE = 256
_MAX_POINTS_PER_SLICE = 2**14


def map_shapes(shape: str, transform: Callable[[pa.Array], pa.Array]) -> Column:
    """Apply ``transform`` to the ``shape`` column. It must return one shape per input shape."""

    @F.arrow_udf(SHAPE_TYPE)
    def transform_batch(shapes: pa.Array) -> pa.Array:
        # Arrow would otherwise retain memory from earlier batches for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [transform(batch_slice) for batch_slice in _iter_slices(shapes)] or [shapes]
        )

    return transform_batch(shape)


def _iter_slices(shapes: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``shapes``. A shape over the point limit gets its own slice."""
    point_offsets = np.arange(len(shapes) + 1)
    level = shapes
    while not pa.types.is_struct(level.type) and len(level):
        point_offsets = level.offsets.to_numpy()[point_offsets]
        level = level.values
    start = 0
    while start < len(shapes):
        end = (
            point_offsets.searchsorted(
                point_offsets[start] + _MAX_POINTS_PER_SLICE, "right"
            )
            - 1
        )
        count = min(max(int(end) - start, 1), _MAX_SHAPES_PER_SLICE)
        yield shapes.slice(start, count)
        start += count
