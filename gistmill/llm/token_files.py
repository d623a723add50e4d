"""Write a tokenized corpus as Arrow files of fixed-length sequences, and read it back.

Files use the Arrow IPC file format, whose footer allows random access to batches. Batches are
uncompressed and equal in size, except for the last in each file, so a trainer can memory-map a file
for zero-copy access to any sequence. Documents are packed across sequence boundaries, and only the
last sequence of a file is padded. Each row contains:

- `input_ids`: a fixed-size list of 16-bit token ids, or 32-bit ids for a large vocabulary;
- `attention_mask`: a fixed-size list of booleans, false for padding;
- `start_mask`: a fixed-size list of booleans, true for the first token of each document;
- `doc_ids`: the ids of the documents that start in this sequence.
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.arrays import (
    CHUNK_BYTES,
    iter_chunk_slices,
    list_array,
    sizes_to_offsets,
)
from gistmill.llm.file_sets import (
    commit_files,
    get_committed_manifest,
    read_manifest,
    unique_file_name,
    create_file_set,
)
from gistmill.llm.frames import select_keyed_texts, cache_per_worker
from gistmill.llm.word_encoder import WordEncoder, read_tokenizer_json
from gistmill.operators.numbering import with_offsets
from gistmill.sources.batches import flat_map
from gistmill.storage.location import Address, Location, resolve_location
from gistmill.storage.workspace import materialize, work_scope

_FILE_SCHEMA = (
    "task int, number int, path string, n_bytes long, n_sequences long, n_tokens long"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file layout. Files roll over at a document boundary after reaching `file_tokens`."""

    sequence_length: int = 2048
    batch_sequences: int = 256
    file_tokens: int = 1 << 28
    pad_id: int = 0


def write_token_files(
    docs: DataFrame,
    output: Address,
    tokenizer_file: str | os.PathLike,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each `text`, append `eos_id`, and write to a new directory in `doc_id` order.

    Texts are range-partitioned by id in one shuffle, and each task encodes and writes its
    partition. Null text is treated as empty and produces only `eos_id`. No rows are dropped: null
    ids sort last, and ties are broken by text hash. The manifest records each file's global token
    offset as `first_token`.
    """
    output_dir = create_file_set(output)
    tokenizer_json = read_tokenizer_json(tokenizer_file)
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: WordEncoder(tokenizer_json)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_id = max(get_encoder().largest_id, eos_id, layout.pad_id)
        id_dtype = np.uint16 if max_id < 1 << 16 else np.uint32
        chunk_bytes = min(CHUNK_BYTES, layout.file_tokens)
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], chunk_bytes)
        )
        for file_idx, first_chunk in enumerate(chunks):
            file = output_dir / unique_file_name(".arrow")
            with file.create() as stream:
                writer = _SequenceWriter(stream, layout, id_dtype)
                for chunk in chain([first_chunk], chunks):
                    ids, offsets = get_encoder().encode(chunk["text"])
                    ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
                    writer.add(
                        chunk["doc_id"],
                        ids_with_eos,
                        offsets[:-1] + np.arange(len(chunk)),
                    )
                    if writer.n_tokens >= layout.file_tokens:
                        break
                writer.finish()
                stats = [stream.tell(), writer.n_sequences, writer.n_tokens]
            sort_key = np.int32([TaskContext.get().partitionId(), file_idx])
            names = [field.split()[0] for field in _FILE_SCHEMA.split(",")]
            yield pa.record_batch(
                [[value] for value in (*sort_key, file.name, *stats)], names
            )

    sort_cols = [F.asc_nulls_last("doc_id"), "variant"]
    sorted_texts = (
        select_keyed_texts(docs)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    with work_scope():
        files = materialize(
            sorted_texts.mapInArrow(write_partition, _FILE_SCHEMA), "token-files"
        )
        manifest = with_offsets(
            files, ["task", "number"], F.col("n_tokens"), "first_token"
        )
        commit_files(manifest.drop("task", "number"), output_dir)


def read_token_files(
    spark: SparkSession, directory: Address, with_ids: bool = True
) -> DataFrame:
    """Read token files into one row per document. Each file is streamed by a single task.

    The columns are `doc_id`, `start` (global token offset, excluding padding), `n_tokens`,
    `ids_crc32` (checksum of the ids as little-endian 32-bit integers) and, if `with_ids` is set,
    `token_ids`.
    """
    directory = resolve_location(directory)

    def read_file(path: str, start: int) -> Iterator[tuple]:
        for doc_id, ids in _iter_documents(_open_arrow_file(directory / path)):
            row = doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))
            yield (*row, ids.astype(np.int32)) if with_ids else row
            start += len(ids)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema += ", token_ids array<int>" if with_ids else ""
    input_cols = ["path", "first_token"]
    return flat_map(
        read_manifest(spark, directory).select(input_cols),
        read_file,
        input_cols,
        schema,
        input_cols,
    )


class TokenSequences:
    """Random access to the sequences in a directory, for use by a training data loader."""

    def __init__(self, directory: Location) -> None:
        manifest = get_committed_manifest(directory)
        files = pq.read_table(manifest.path, filesystem=manifest.filesystem).sort_by(
            "first_token"
        )
        self._files = [directory / path for path in files["path"].to_pylist()]
        self._firsts = sizes_to_offsets(files["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return one sequence's columns, as memory-mapped views if the storage is mounted."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_idx = self._firsts.searchsorted(index, "right") - 1
        reader = _open_arrow_file(self._files[file_idx])
        batch_size = int(reader.schema.metadata[b"batch_sequences"])
        batch_idx, row_idx = divmod(int(index - self._firsts[file_idx]), batch_size)
        columns = reader.get_batch(batch_idx).columns
        return {
            name: column[row_idx].values
            for name, column in zip(reader.schema.names, columns)
        }


class _SequenceWriter:
    """Packs a stream of documents into batches of fixed-length sequences in a single file."""

    def __init__(
        self, stream: pa.NativeFile, layout: TokenFileLayout, id_dtype: type
    ) -> None:
        mask_type = pa.list_(pa.bool_(), layout.sequence_length)
        columns = {
            "input_ids": pa.list_(
                pa.from_numpy_dtype(id_dtype), layout.sequence_length
            ),
            "attention_mask": mask_type,
            "start_mask": mask_type,
            "doc_ids": pa.list_(pa.int64()),
        }
        self._schema = pa.schema(
            columns, {"batch_sequences": str(layout.batch_sequences)}
        )
        self._file = pa.ipc.new_file(stream, self._schema)
        self._layout = layout
        self._ids = np.empty(0, id_dtype)
        self._is_start = np.empty(0, bool)
        self._doc_ids = pa.array([], pa.int64())
        self.n_tokens = self.n_sequences = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_starts: np.ndarray
    ) -> None:
        is_start = np.zeros(len(token_ids), bool)
        is_start[doc_starts] = True
        self._ids = np.concatenate([self._ids, token_ids])
        self._is_start = np.concatenate([self._is_start, is_start])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.n_tokens += len(token_ids)
        batch_tokens = self._layout.sequence_length * self._layout.batch_sequences
        while len(self._ids) >= batch_tokens:
            self._write_batch(batch_tokens)

    def finish(self) -> None:
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._file.close()

    def _write_batch(self, n_tokens: int) -> None:
        seq_len = self._layout.sequence_length
        padding = (0, -n_tokens % seq_len)
        ids = np.pad(self._ids[:n_tokens], padding, constant_values=self._layout.pad_id)
        attention_mask = np.pad(np.ones(n_tokens, bool), padding)
        start_mask = np.pad(self._is_start[:n_tokens], padding)
        doc_offsets = sizes_to_offsets(
            np.count_nonzero(start_mask.reshape(-1, seq_len), axis=1)
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(v, seq_len)
            for v in (ids, attention_mask, start_mask)
        ]
        columns.append(list_array(self._doc_ids[: doc_offsets[-1]], doc_offsets))
        self._file.write_batch(pa.record_batch(columns, self._schema))
        self._ids, self._is_start = self._ids[n_tokens:], self._is_start[n_tokens:]
        self._doc_ids = self._doc_ids[doc_offsets[-1] :]
        self.n_sequences += len(ids) // seq_len


def _open_arrow_file(file: Location) -> pa.RecordBatchFileReader:
    return pa.ipc.open_file(
        pa.memory_map(file.path) if file.is_mounted else file.open()
    )


def _iter_documents(
    reader: pa.RecordBatchFileReader,
) -> Iterator[tuple[int | None, np.ndarray]]:
    doc_id, chunks = None, []
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        ids = batch["input_ids"].values.to_numpy()[
            : batch["attention_mask"].values.true_count
        ]
        boundaries = [*np.flatnonzero(batch["start_mask"].values), len(ids)]
        if boundaries[0]:
            chunks.append(ids[: boundaries[0]])
        for next_id, (start, end) in zip(
            batch["doc_ids"].flatten().to_pylist(), pairwise(boundaries)
        ):
            if chunks:
                yield doc_id, np.concatenate(chunks)
            doc_id, chunks = next_id, [ids[start:end]]
    yield doc_id, np.concatenate(chunks)
