"""Stream deduplication that handles any number of duplicates, however late they arrive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows on the integer `key` column over the lifetime of the stream.

    There is no watermark, so every key stays in the state store, which is partitioned by key.
    Unlike its batch form, streaming `dropDuplicates` shuffles every duplicate. Each Arrow batch is
    therefore deduplicated first, so that a hot key does not overload a single task.
    """

    # A nested function is pickled by value, so executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch.column(key).to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
