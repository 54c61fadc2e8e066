"""Run Python over Arrow batches of bounded size, and keep intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ..sources.store import run_folder


def slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose `column` holds about `most` bytes; a longer value stands alone."""
    value = batch.column(column)
    lengths = pc.binary_length(value).fill_null(0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(lengths), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(df: DataFrame, schema: str, convert: Callable[[pa.RecordBatch], dict], text: str = "text",
              most: int = 4 << 20) -> DataFrame:
    """Apply `convert` to slices of at most about `most` bytes of text; it returns the columns of `schema`."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, most):
                columns = convert(part)
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, f.type, from_pandas=False)
                     for f, c in ((f, columns[f.name]) for f in arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, kind: str, row_group_mb: int = 16) -> DataFrame:
    """Write `df` as Parquet into a new folder of the session's shared working folder and read it again.
    Later steps then restart from the files when an executor is lost."""
    path = run_folder(df.sparkSession, kind)
    (df.write.option("compression", "zstd").option("parquet.block.size", row_group_mb << 20).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)
