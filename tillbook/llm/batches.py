"""Python functions over the texts of a table, with its other columns untouched.

Arrow carries the other columns past the function as they are.  Going through
pandas would turn whole numbers beside a NULL into doubles, which cannot hold
ids above 2**53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Characters of text handed over at a time, but for a text that is longer alone.
SLICE = 4 << 20


def slices(lengths: Sequence[int], most: int = SLICE) -> Iterator[slice]:
    """Stretches of texts of these ``lengths`` that sum to at most ``most``, or of one text."""
    start = held = 0
    for i, length in enumerate(lengths):
        if i > start and held + length > most:
            yield slice(start, i)
            start, held = i, 0
        held += length
    if start < len(lengths):
        yield slice(start, len(lengths))


def with_text_columns(df: DataFrame, text: str, compute: Callable[[list[str]], Sequence],
                      added: str) -> DataFrame:
    """``df`` with the columns ``added`` in place of ``text``.

    ``compute`` gets a list of texts, NULL as empty, and returns one sequence
    of values for each column of the schema ``added``.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name != text]
    names = [f.name for f in kept]
    types = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_pylist()
            for part in slices(lengths):
                rows = batch.slice(part.start, part.stop - part.start)
                texts = [t or "" for t in rows.column(text).to_pylist()]
                columns = [pa.array(values, field.type) for values, field in
                           zip(compute(texts), types, strict=True)]
                rest = rows.select(names)
                yield pa.RecordBatch.from_arrays([*rest.columns, *columns], [*names, *types.names])
                # A worker lives on between tasks, and what it holds is missing elsewhere.
                del rows, texts, columns, rest
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, T.StructType([*kept, *new.fields]))
