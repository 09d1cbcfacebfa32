"""Running a text function over a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

#: Text bytes handed to one call, so that a task's memory doesn't follow the length of its documents.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, and one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    df: DataFrame,
    text: str,
    fields: Sequence[StructField],
    start: Callable[[], Callable[[list], Sequence]],
    keep: Sequence[str] | None = None,
    limit: int = SLICE_BYTES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add ``fields``, computed from the column ``text`` by the function that ``start`` returns.

    ``start`` runs once per task; what it returns takes a list of texts (None where the column is null) and
    returns one list or array per field. ``keep`` names the input columns to carry along (all by default). An
    input column named like one of ``fields`` is replaced. The columns ``also`` are passed to the function as further
    lists.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    schema = StructType([df.schema[c] for c in kept] + list(fields))
    kinds = [to_arrow_type(f.dataType) for f in fields]
    used = list(dict.fromkeys([*kept, text, *also]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, text, limit):
                made = work(*(part.column(c).to_pylist() for c in (text, *also)))
                made = [x.cast(kind) if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(made, kinds, strict=True)]
                columns = [part.column(c) for c in kept] + made
                yield pa.RecordBatch.from_arrays(columns, names=kept + [f.name for f in fields])

    return df.select(*[f"`{c}`" for c in used]).mapInArrow(run, schema)
