"""Write example shards as `chunked/SPLIT/SPLIT-N.bin`.

Each file is written to a temporary path and then renamed, so readers never see a partial file.
Its bytes depend only on its rows, so writes are idempotent across retried or speculative tasks.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.paths import SHARD_FOLDER, shard_path
from gistmill.functions.placement import SPLITS
from gistmill.sources.example_format import ExampleCodec, frame_record
from gistmill.storage.location import Location
from gistmill.storage.publishing import scratch_folder

# Target bytes to sort and write per task. A larger file is still written by a single task.
TASK_BYTES = 256 << 20


@dataclass(frozen=True)
class OutputSizeEstimate:
    """Estimated output size in bytes and the number of consecutive shards it spans."""

    n_bytes: int
    n_shards: int

    def n_tasks(self, n_cores: int) -> int:
        """Return a task count based on output size and cores, capped at the maximum file count."""
        return min(
            max(math.ceil(self.n_bytes / TASK_BYTES), n_cores),
            len(SPLITS) * self.n_shards,
        )


def column_bytes(df: DataFrame, columns: Sequence[str]) -> int:
    """Return the total size of the given text columns in bytes. `df` should be cheap to scan."""
    totals = df.agg(*(F.sum(F.octet_length(name)) for name in columns)).first()
    return sum(total or 0 for total in totals)


def write_examples(
    examples: DataFrame,
    dataset: Location,
    sort_cols: Sequence[str],
    output_size: OutputSizeEstimate,
) -> None:
    """Write each row's `article` and `abstract` to the file for its `split` and `shard`.

    Both text columns must be non-null. Records are sorted by `sort_cols` within each file. Empty
    shards produce no file, and existing files are not overwritten.
    """
    text_cols = [F.col("article").cast("binary"), F.col("abstract").cast("binary")]
    _write_shards(
        examples, dataset, sort_cols, output_size, text_cols, ExampleCodec().encode
    )


def write_payloads(
    records: DataFrame,
    dataset: Location,
    sort_cols: Sequence[str],
    output_size: OutputSizeEstimate,
) -> None:
    """Like `write_examples`, but for rows with an already encoded `payload`."""
    _write_shards(records, dataset, sort_cols, output_size, [F.col("payload")], bytes)


def _write_shards(
    df: DataFrame,
    dataset: Location,
    sort_cols: Sequence[str],
    output_size: OutputSizeEstimate,
    fields: Sequence[Column],
    encode: Callable[..., bytes],
) -> None:
    spark = df.sparkSession
    n_tasks = output_size.n_tasks(spark.sparkContext.defaultParallelism)
    # Assign files to tasks round-robin. Hash partitioning would cause skew and leave tasks empty.
    file_idx = F.array_position(
        F.lit(list(SPLITS)), F.col("split")
    ) * output_size.n_shards + F.col("shard")
    sentinel_df = spark.range(n_tasks, numPartitions=1).toDF("task")
    sorted_df = (
        df.withColumn("task", file_idx % n_tasks)
        .unionByName(sentinel_df, allowMissingColumns=True)
        .repartitionById(n_tasks, F.col("task").cast("int"))
        .sortWithinPartitions(F.asc_nulls_last("shard"), "split", *sort_cols)
        .select(shard_path(F.col("split"), F.col("shard")).alias("file"), *fields)
    )
    (dataset / SHARD_FOLDER).make_folder()
    with scratch_folder(dataset) as scratch:
        write_partition = partial(
            _write_files, dataset=dataset, scratch=scratch, encode=encode
        )
        sorted_df.mapInArrow(write_partition, "written string").write.save(
            format="noop", mode="append"
        )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    dataset: Location,
    scratch: Location,
    encode: Callable[..., bytes],
) -> Iterator[pa.RecordBatch]:
    """Write a partition that is sorted by file and ends with a sentinel row whose file is null.

    A file is committed only once the next file's first row or the sentinel arrives. End of input
    does not guarantee a complete file, because a worker also sees it when its executor dies.
    """
    records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    temp_file = scratch / uuid.uuid4().hex
    pending_path = None
    for path, group in groupby(records, itemgetter(0)):
        if pending_path:
            temp_file.move_to(dataset / pending_path)
            yield pa.record_batch({"written": [pending_path]})
        pending_path = path if path and not (dataset / path).exists() else None
        if pending_path:
            with temp_file.create() as stream:
                for _, *values in group:
                    stream.write(frame_record(encode(*values)))
