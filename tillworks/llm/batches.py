"""Apply Python functions to text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tillworks.functions import ColumnOrName

# Text uses about 20x its raw size in memory once split into Python objects.
_SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches() -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit.

    Spark's default suits narrow rows. Text batches are copied several times, both off-heap and in
    the Python worker, and that memory is not released between tasks.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(2 * _SLICE_BYTES))


def sanitize_text(text: ColumnOrName) -> Column:
    """Prepare text for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_text_batches(
    func: Callable[[list[str]], pa.Array], return_type: str, text: ColumnOrName
) -> Column:
    """Apply `func` to a text column in batches of about 2 MB, without splitting individual values."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk.to_pylist()) for chunk in _slices(texts)])

    use_small_batches()
    return arrow_udf(process_batch, return_type)(sanitize_text(text))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split the array between values wherever the cumulative size crosses a multiple of `_SLICE_BYTES`."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = (
        np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES)) + 1
    ).tolist()
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]
