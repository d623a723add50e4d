"""Run a small Python decoder over the rows of a DataFrame in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Flush a batch when its row count or its combined input and output bytes reach these limits.
MAX_BATCH_ROWS = 512
MAX_BATCH_BYTES = 16 << 20

Decoder = Callable[..., Iterable[tuple]]


def flat_map(
    df: DataFrame,
    decode: Decoder,
    input_cols: Sequence[str],
    schema: str,
    drop: Sequence[str] = (),
    threads: int = 1,
) -> DataFrame:
    """Call `decode` on each row's `input_cols` and emit one row per tuple it yields.

    The tuples must match `schema`. They are appended to the input's columns, excluding `drop`,
    which pass through as Arrow data. Output is streamed in small batches, so memory stays bounded
    however much one input row yields, and the JVM processes one batch while Python decodes the
    next. An I/O-bound decoder that returns a list can be run in multiple `threads`.
    """
    decoded_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(decoded_schema).types
    passthrough_fields = [
        field for field in df.schema if field.name not in (*drop, *decoded_schema.names)
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    output_cols = passthrough_cols + decoded_schema.names

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], values: list[tuple]
    ) -> pa.RecordBatch:
        decoded_arrays = [
            pa.array(column, dtype) for column, dtype in zip(zip(*values), arrow_types)
        ]
        passthrough_arrays = [
            batch.column(name).take(row_indices) for name in passthrough_cols
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + decoded_arrays, output_cols
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, values, n_bytes = [], [], 0
            input_rows = zip(*(batch.column(name).to_pylist() for name in input_cols))
            for row_idx, (row, results) in enumerate(
                _decode_rows(decode, input_rows, threads)
            ):
                n_bytes += _estimate_row_bytes(row)
                for value in results:
                    row_indices.append(row_idx)
                    values.append(value)
                    n_bytes += _estimate_row_bytes(value)
                    if len(values) >= MAX_BATCH_ROWS or n_bytes >= MAX_BATCH_BYTES:
                        yield build_batch(batch, row_indices, values)
                        row_indices, values, n_bytes = [], [], 0
            if values:
                yield build_batch(batch, row_indices, values)

    projected_df = df.select(*dict.fromkeys([*passthrough_cols, *input_cols]))
    return projected_df.mapInArrow(
        decode_partition, StructType(passthrough_fields + decoded_schema.fields)
    )


def _decode_rows(
    decode: Decoder, rows: Iterator[tuple], threads: int
) -> Iterator[tuple]:
    """Yield each row with its decoded results, in input order and with bounded read-ahead."""
    if threads == 1:
        yield from ((row, decode(*row)) for row in rows)
        return
    with ThreadPoolExecutor(threads) as pool:
        while chunk := list(islice(rows, 4 * threads)):
            yield from zip(chunk, pool.map(decode, *zip(*chunk)))


def _estimate_row_bytes(row: tuple) -> int:
    return sum([len(value) for value in row if isinstance(value, (str, bytes))])
