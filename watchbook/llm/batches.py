"""Running array code over the Arrow batches of a task, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

SLICE_BYTES = 2**20


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Lists, NumPy arrays or Arrow arrays by name, as a batch of exactly ``schema``."""

    def typed(values: Any, kind: pa.DataType) -> pa.Array:
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    arrays = [typed(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """The arrays of a batch by name."""
    return dict(zip(batch.schema.names, batch.columns))


def result_schema(rows: DataFrame, keep: Sequence[str], added: str) -> StructType:
    """The columns ``keep`` of ``rows``, then the ``added`` ones, which win a clash of names.

    Kept columns keep their exact type. A join on a key whose fields had become nullable would cast
    the other side, and could then neither use nor pass on a partitioning.
    """
    new = StructType.fromDDL(added)
    kept = [
        rows.schema[name]
        for name in dict.fromkeys(keep)
        if name.lower() not in new.names
    ]
    return StructType([*kept, *new])


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Columns]],
    keep: Sequence[str],
    added: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields columns by name; see :func:`result_schema`."""
    schema = result_schema(rows, keep, added)
    arrow = to_arrow_schema(schema)

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from (to_record_batch(columns, arrow) for columns in work(batches))
        # A worker outlives its task, and would hold on to the most memory that it ever needed.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame,
    by: str,
    work: Callable[[pa.RecordBatch], Columns],
    keep: Sequence[str],
    added: str,
) -> DataFrame:
    """The same for one whole group at a time. The caller bounds the size of a group."""
    schema = result_schema(rows, keep, added)
    arrow = to_arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(work(pa.concat_batches(group.to_batches())), arrow)
        )

    return rows.groupBy(by).applyInArrow(apply, schema)


def slice_text_batches(
    batches: Batches, most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows that hold at most ``most_bytes`` of ``text``, plus one text."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        number = (np.cumsum(sizes) - sizes) // most_bytes
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(number)) + 1, len(batch)]
        ):
            yield batch[start:end]


def map_texts(
    docs: DataFrame,
    measure: Callable[[pa.Array], Columns],
    keep: Sequence[str],
    added: str,
) -> DataFrame:
    """One row per row of ``docs``: its columns ``keep`` and what ``measure`` makes of ``text``."""

    def work(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            yield {**batch_to_columns(batch), **measure(batch["text"])}

    needed = [f"`{name}`" for name in dict.fromkeys([*keep, "text"])]
    return map_batches(docs.select(*needed), work, keep, added)


def group_start_mask(batch: pa.RecordBatch, by: Sequence[str]) -> np.ndarray:
    """Which rows differ from the row before in a numeric column of ``by``."""
    starts = np.arange(len(batch)) == 0
    for name in by:
        values = batch[name].to_numpy()
        starts[1:] |= values[1:] != values[:-1]
    return starts


def rebatch_by_group(batches: Batches, by: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Recut sorted batches so that none ends inside a group. Suits many small groups."""
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        last = np.flatnonzero(group_start_mask(rows, by))[-1]
        if last:
            yield rows[:last]
        unfinished = [rows[last:]]
    yield from unfinished


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive things of these sizes start, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_into_lists(
    values: pa.Array, owners: np.ndarray, n_owners: int
) -> pa.ListArray:
    """One list per owner, of ``values`` whose ``owners`` are in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_owners + 1)), values
    )
