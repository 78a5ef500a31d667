"""Helpers for applying a transform to a column in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from routeledger.llm.expressions import expand_struct

# Transforms allocate many times the size of their input. A slice exceeds this limit by at most one text.
SLICE_BYTES = 2**20

BatchTransform = Callable[[pa.Array], Mapping[str, object]]


def disable_huge_pages() -> None:
    """Disable NumPy's huge page requests in this worker, equivalent to NUMPY_MADVISE_HUGEPAGE=0.

    Transform arrays live for milliseconds. On VMs, allocating a huge page can cost more than the computation itself.
    """
    np._core.multiarray._set_madvise_hugepage(False)


def slice_by_size(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split strings, lists or structs of these into roughly equal slices, targeting `target_size` bytes or elements."""
    ends = np.cumsum(_sizes(values))
    if len(ends):
        bounds = np.linspace(0, ends[-1], -(-ends[-1] // target_size) + 1)
        yield from (
            slice(*pair)
            for pair in pairwise(np.unique(ends.searchsorted(bounds, "right")).tolist())
        )


def _sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_sizes, values.flatten()))
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1


def with_computed_fields(
    df: DataFrame,
    source: Column,
    fields: str,
    transform: BatchTransform,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `transform` to slices of `source` and add its outputs as columns, using the DDL schema in `fields`."""
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        disable_huge_pages()
        for batch in batches:
            for row_slice in slice_by_size(batch, slice_bytes):
                result = transform(batch[row_slice])
                columns = [
                    pa.array(result[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    return expand_struct(df, arrow_udf(transform_batches, schema)(source))


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
