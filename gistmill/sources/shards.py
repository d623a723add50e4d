"""Read example shards, from folders or from a table that holds one file per row.

By default, a corrupt file yields the records before its first error and does not fail the job. To
detect corruption, call `audit` or pass `refuse_damage` or `CorruptionLog.note` as `on_damage`.
"""

from __future__ import annotations

import hashlib
import io
import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.paths import ALL_SHARDS, matches_glob
from gistmill.sources.batches import flat_map
from gistmill.sources.example_format import (
    ABSTRACT_FEATURE,
    ARTICLE_FEATURE,
    HEADER_BYTES,
    ShardCorruption,
    ExampleCodec,
    first_bytes,
)
from gistmill.sources.tree import (
    FileListing,
    find_files,
    is_non_retryable,
    open_listed_file,
)
from gistmill.storage.location import Address, Location
from gistmill.storage.workspace import materialize, new_work_folder

log = logging.getLogger(__name__)

# Files on disk are split into blocks of about this size, which tasks can decode in parallel.
BLOCK_BYTES = 32 << 20

_BUFFER_BYTES = 4 << 20

_BLOCK_SCHEMA = (
    "start bigint, end bigint, first_record_idx bigint, n_incomplete_before bigint, "
    "n_records bigint, n_incomplete bigint, damage string"
)

# Maps a record's payload and feature dict to output rows.
RecordMapper = Callable[[bytes, dict], Iterable[tuple]]

# Called in a task with the `audit` row of a corrupt file, possibly more than once.
CorruptionHandler = Callable[[dict], None]

_AUDIT_SCHEMA = (
    "path string, n_bytes bigint, status string, damage_offset bigint, n_records bigint, "
    "n_incomplete bigint"
)


class CorruptShardError(Exception):
    """Raised when a shard file is corrupt and the caller chose to fail on corruption."""


def refuse_damage(file: dict) -> None:
    raise CorruptShardError(f"A shard is damaged: {file}")


class CorruptionLog:
    """Records corruption found during decoding, avoiding a separate audit pass.

    Each entry is a small file keyed by shard path, so task retries are idempotent.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_work_folder(spark, "damage")
        self._folder.make_folder()
        self.note: CorruptionHandler = partial(_write_corruption_entry, self._folder)

    def damaged_files(self) -> DataFrame:
        """Return the `audit` rows logged so far."""
        entries_df = find_files(self._spark, self._folder, "*.json").read()
        audit_row = F.from_json(F.col("content").cast("string"), _AUDIT_SCHEMA)
        return entries_df.select(audit_row.alias("note")).select("note.*")


def report_corruption(
    corrupt_df: DataFrame, table: Location, fail: bool = False
) -> None:
    """Write the `audit` rows of corrupt files to a new table, and warn if there are any.

    Raises:
        CorruptShardError: if any file is corrupt and `fail` is set.
    """
    corrupt_df.write.parquet(table.uri)
    corrupt_df = corrupt_df.sparkSession.read.schema(corrupt_df.schema).parquet(
        table.literal_uri
    )
    n_corrupt = corrupt_df.count()
    if n_corrupt and fail:
        raise CorruptShardError(
            f"{n_corrupt} damaged shard files, such as {corrupt_df.first()}"
        )
    if n_corrupt:
        log.warning("%d shard files are damaged and were read only in part", n_corrupt)


class Shards(ABC):
    """A set of shard files. Records are keyed by `path` and a 0-based `record_idx`."""

    spark: SparkSession

    def examples(
        self,
        per_file_df: DataFrame | None = None,
        on_damage: CorruptionHandler | None = None,
    ) -> DataFrame:
        """Return one row per record with its `payload_bytes`, `article` and `abstract`.

        A text column is null if its feature has no bytes value or is not valid UTF-8. If given,
        `per_file_df` has one row per `path`. Only those files are read, and its other columns are
        joined before decoding, which is far cheaper than joining them to the decoded records.
        """
        schema = "payload_bytes bigint, article binary, abstract binary"
        records_df = self._decode(_extract_texts, schema, per_file_df, on_damage)
        return records_df.withColumns(
            {c: F.try_validate_utf8(c) for c in ("article", "abstract")}
        )

    def payloads(self, on_damage: CorruptionHandler | None = None) -> DataFrame:
        """Return one row per record with its raw `payload`."""
        return self._decode(
            lambda payload, _: [(payload,)], "payload binary", None, on_damage
        )

    def features(self) -> DataFrame:
        """Return one row per feature value, with the value in the column for its `kind`."""
        schema = (
            "feature string, value_idx int, kind string, "
            "bytes_value binary, float_value double, int_value bigint"
        )
        return self._decode(_extract_feature_values, schema, None, None).select(
            "path",
            "record_idx",
            "feature",
            "value_idx",
            "kind",
            F.length("bytes_value").cast("bigint").alias("n_bytes"),
            F.try_validate_utf8("bytes_value").alias("text_value"),
            "float_value",
            "int_value",
        )

    def audit(self) -> DataFrame:
        """Return one row per file, reporting whether and where it is corrupt.

        `status` is `ok`, `empty`, `cut_header`, `bad_length`, `cut_payload`, `bad_payload` or, for
        a listed file that cannot be opened, `unreadable`. `damage_offset` is the byte offset of the
        corrupt record. `n_records` counts the records before it, and `n_incomplete` counts how many
        of those lack a readable article or abstract.
        """
        default_status = F.when(F.col("n_bytes") == 0, "empty").otherwise("ok")
        return self._file_summaries().select(
            "path",
            "n_bytes",
            F.coalesce("damage", default_status).alias("status"),
            F.when(F.col("damage").isNotNull(), F.col("end")).alias("damage_offset"),
            "n_records",
            "n_incomplete",
        )

    def damaged_files(self) -> DataFrame:
        """Return the `audit` rows of corrupt files."""
        return self.audit().filter(F.col("damage_offset").isNotNull())

    @abstractmethod
    def total_bytes(self) -> int:
        """Return the total size of all files in bytes."""

    @abstractmethod
    def _decode(
        self,
        mapper: RecordMapper,
        schema: str,
        per_file_df: DataFrame | None,
        on_damage: CorruptionHandler | None,
    ) -> DataFrame:
        """Decode records to `path`, the `per_file_df` columns, `record_idx` and `mapper` output."""

    @abstractmethod
    def _file_summaries(self) -> DataFrame:
        """Return `path`, `n_bytes` and the block columns, treating each file as one block."""


class TableShards(Shards):
    """Shards stored in a table with the columns `path` and `content`."""

    def __init__(self, files_df: DataFrame, pattern: str = ALL_SHARDS) -> None:
        self.spark = files_df.sparkSession
        content = F.coalesce("content", F.lit(b"")).alias("content")
        self._files = files_df.filter(matches_glob(F.col("path"), pattern)).select(
            "path", content
        )

    def total_bytes(self) -> int:
        return self._files.agg(F.sum(F.length("content"))).first()[0] or 0

    def _decode(
        self,
        mapper: RecordMapper,
        schema: str,
        per_file_df: DataFrame | None,
        on_damage: CorruptionHandler | None,
    ) -> DataFrame:
        codec = ExampleCodec()

        def decode(path: str, content: bytes) -> Iterator[tuple]:
            records = codec.records(io.BytesIO(content), 0, len(content))
            return _records_to_rows(
                _iter_valid_records(records, on_damage, path, len(content)), 0, mapper
            )

        files_df = (
            self._files
            if per_file_df is None
            else self._files.join(per_file_df, "path")
        )
        input_cols = ["path", "content"]
        return flat_map(
            files_df, decode, input_cols, f"record_idx bigint, {schema}", ["content"]
        )

    def _file_summaries(self) -> DataFrame:
        codec = ExampleCodec()

        def summarize(content: bytes) -> Iterator[tuple]:
            return _split_into_blocks(
                codec.records(io.BytesIO(content), 0, len(content)), len(content) + 1
            )

        files_df = self._files.withColumn("n_bytes", F.length("content").cast("bigint"))
        return flat_map(files_df, summarize, ["content"], _BLOCK_SCHEMA, ["content"])


class FileShards(Shards):
    """Shards stored as files in folders. Files are streamed, so they can be of any size.

    The format has no sync markers, so a large file is first scanned sequentially to validate it
    and index its block offsets. The blocks are then distributed across tasks for decoding.
    """

    def __init__(self, listing: FileListing, block_bytes: int = BLOCK_BYTES) -> None:
        self.spark = listing.files.sparkSession
        self.root = listing.root
        self._listing = listing
        self._block_bytes = block_bytes
        self._index: DataFrame | None = None

    @classmethod
    def find(
        cls, spark: SparkSession, root: Address, pattern: str = ALL_SHARDS
    ) -> FileShards:
        """Find the shard files under `root` that match `pattern`."""
        return cls(find_files(spark, root, pattern))

    def total_bytes(self) -> int:
        return self._listing.n_bytes

    def _decode(
        self,
        mapper: RecordMapper,
        schema: str,
        per_file_df: DataFrame | None,
        on_damage: CorruptionHandler | None,
    ) -> DataFrame:
        root, codec = self.root, ExampleCodec()

        def decode(
            path: str,
            was_valid: bool,
            n_bytes: int,
            start: int,
            end: int,
            *start_counts: int,
        ) -> Iterator[tuple]:
            # Fail on corruption in a block that passed validation, since no audit would report it.
            handler = refuse_damage if was_valid else on_damage
            records = _read_file_records(codec, root, path, start, end)
            return _records_to_rows(
                _iter_valid_records(records, handler, path, n_bytes, *start_counts),
                start_counts[0],
                mapper,
            )

        count_cols = ["first_record_idx", "n_incomplete_before"]
        block_cols = ["was_sound", "n_bytes", "start", "end", *count_cols]
        if self._index is not None or self._listing.max_file_bytes > self._block_bytes:
            was_valid = F.col("damage").isNull()
            # Extend a corrupt file's last block to EOF to hit the same error as an unsplit read.
            end = F.when(was_valid, F.col("end")).otherwise(F.col("n_bytes"))
            blocks_df = self._checked_blocks().withColumns(
                {"was_sound": was_valid, "end": end}
            )
        else:
            whole_file = {
                "was_sound": F.lit(False),
                "start": F.lit(0),
                "end": F.col("n_bytes"),
            }
            blocks_df = self._listing.files.withColumns(
                whole_file | dict.fromkeys(count_cols, F.lit(0))
            )
        blocks_df = blocks_df.select("path", *block_cols)
        if per_file_df is not None:
            blocks_df = blocks_df.join(per_file_df, "path")
        blocks_df = blocks_df.repartition(self._listing.n_tasks)
        return flat_map(
            blocks_df,
            decode,
            ["path", *block_cols],
            f"record_idx bigint, {schema}",
            block_cols,
        )

    def _file_summaries(self) -> DataFrame:
        aggs = (
            F.max(name).alias(name)
            for name in ("end", "damage", "n_records", "n_incomplete")
        )
        return self._checked_blocks().groupBy("path", "n_bytes").agg(*aggs)

    def _checked_blocks(self) -> DataFrame:
        """Return the block index for all files, materializing it on first use."""
        root = self.root
        block_bytes = self._block_bytes
        codec = ExampleCodec()

        def index_file(path: str, n_bytes: int) -> Iterator[tuple]:
            return _split_into_blocks(
                _read_file_records(codec, root, path, 0, n_bytes), block_bytes
            )

        if self._index is None:
            blocks_df = flat_map(
                self._listing.spread(), index_file, ["path", "n_bytes"], _BLOCK_SCHEMA
            )
            self._index = materialize(blocks_df, "shard-index")
        return self._index


def _write_corruption_entry(folder: Location, file: dict) -> None:
    temp_file = folder / uuid.uuid4().hex
    temp_file.write_bytes(json.dumps(file).encode())
    temp_file.move_to(
        folder / f"{hashlib.sha256(file['path'].encode()).hexdigest()}.json"
    )


def _read_file_records(
    codec: ExampleCodec, root: Location, path: str, start: int, end: int
) -> Iterator[tuple]:
    try:
        file = open_listed_file(root, path)
    except OSError as error:
        if is_non_retryable(error):
            raise ShardCorruption("unreadable", start) from error
        raise
    with io.BufferedReader(file, min(max(end - start, 1), _BUFFER_BYTES)) as stream:
        yield from codec.records(stream, start, end)


def _iter_valid_records(
    records: Iterator[tuple],
    on_damage: CorruptionHandler | None,
    path: str,
    n_bytes: int,
    n_records: int = 0,
    n_incomplete: int = 0,
) -> Iterator[tuple]:
    """Yield records until the first corrupt one. Counts continue from the file's earlier blocks."""
    try:
        for payload, features in records:
            n_records += 1
            n_incomplete += on_damage is not None and not _is_complete(features)
            yield payload, features
    except ShardCorruption as error:
        if on_damage is not None:
            names = (field.split()[0] for field in _AUDIT_SCHEMA.split(","))
            values = path, n_bytes, error.status, error.offset, n_records, n_incomplete
            on_damage(dict(zip(names, values)))


def _records_to_rows(
    records: Iterator[tuple], first_record_idx: int, mapper: RecordMapper
) -> Iterator[tuple]:
    for record_idx, record in enumerate(records, first_record_idx):
        for row in mapper(*record):
            yield record_idx, *row


def _split_into_blocks(records: Iterator[tuple], block_bytes: int) -> Iterator[tuple]:
    """Split a file's records into blocks. The last block may be empty and reports any corruption.

    Each block has the cumulative total and incomplete record counts at its start and end.
    """
    start = end = n_records = n_incomplete = 0
    start_counts, corruption_status = (0, 0), None
    try:
        for payload, features in records:
            end += HEADER_BYTES + len(payload)
            n_records += 1
            n_incomplete += not _is_complete(features)
            if end - start >= block_bytes:
                yield start, end, *start_counts, n_records, n_incomplete, None
                start, start_counts = end, (n_records, n_incomplete)
    except ShardCorruption as error:
        corruption_status = error.status
    yield start, end, *start_counts, n_records, n_incomplete, corruption_status


def _is_complete(features: dict) -> bool:
    texts = [
        first_bytes(features, name) for name in (ARTICLE_FEATURE, ABSTRACT_FEATURE)
    ]
    return all(text is not None and _is_utf8(text) for text in texts)


def _is_utf8(text: bytes) -> bool:
    try:
        text.decode()
    except UnicodeDecodeError:
        return False
    return True


def _extract_texts(payload: bytes, features: dict) -> Iterator[tuple]:
    article = first_bytes(features, ARTICLE_FEATURE)
    yield len(payload), article, first_bytes(features, ABSTRACT_FEATURE)


def _extract_feature_values(_: bytes, features: dict) -> Iterator[tuple]:
    for name, feature in features.items():
        for index, value in enumerate(feature.bytes_list.value):
            yield name, index, "bytes", value, None, None
        for index, value in enumerate(feature.float_list.value):
            yield name, index, "float", None, value, None
        for index, value in enumerate(feature.int64_list.value):
            yield name, index, "int64", None, None, value
