"""Add result columns to a DataFrame of documents while preserving its other columns."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gistmill.llm.arrays import CHUNK_BYTES, iter_chunk_slices
from gistmill.operators.joins import fits_broadcast
from gistmill.storage.workspace import materialize_result

T = TypeVar("T")

# Document ids may not be unique, so rows are keyed by id and text hash.
ROW_KEY = ("doc_id", "variant")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `ROW_KEY` columns and `text`."""
    return docs.select(
        F.col("doc_id").cast("bigint"), _text_hash().alias("variant"), "text"
    )


def find(
    docs: DataFrame, compute: Callable[[DataFrame], DataFrame], purpose: str
) -> DataFrame:
    """Apply `compute` to `select_keyed_texts(docs)` and materialize the result as a work table.

    Every intermediate step is materialized, so its shuffle files are removed as soon as it
    finishes, and the intermediate tables are deleted once the result is written. Disk usage is
    therefore that of a single step rather than of all steps combined.
    """
    spark = docs.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialize_result(
            spark, lambda: compute(select_keyed_texts(docs)), purpose
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def extend(docs: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = _temp_column_name()
    return _flatten_struct(docs.select("*", fields.alias(temp_col)), temp_col)


def enrich_with_results(
    docs: DataFrame, results_df: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join `results_df` to the documents and add the fields returned by `build_fields`.

    `build_fields` receives the matching result row as a struct, or null if there is no match.
    `results_df` is a work table with at most one row per `ROW_KEY`. If it is small enough, it is
    broadcast to avoid shuffling the texts. Otherwise they are shuffled once, on that key.
    """
    temp_col = _temp_column_name()
    return _flatten_struct(
        _join_on_row_key(docs, results_df, temp_col, "left").withColumn(
            temp_col, build_fields(F.col(temp_col))
        ),
        temp_col,
    )


def join_results(texts_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Inner join the output of `select_keyed_texts` to the work table `results_df` on `ROW_KEY`."""
    temp_col = _temp_column_name()
    return _join_on_row_key(texts_df, results_df, temp_col, "inner").select(
        f"{temp_col}.*", "text"
    )


def exclude_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `ROW_KEY` is not in the work table `keys_df`."""
    return _join_on_row_key(
        docs, keys_df.select(*ROW_KEY), _temp_column_name(), "left_anti"
    )


def select_distinct_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents that match the work table `keys_df`, deduplicated by `ROW_KEY`."""
    temp_col = _temp_column_name()
    matched_df = _join_on_row_key(docs, keys_df.select(*ROW_KEY), temp_col, "left_semi")
    by_key = matched_df.groupBy("doc_id", _text_hash())
    return by_key.agg(F.first(F.struct("*")).alias(temp_col)).select(f"{temp_col}.*")


def apply_arrow_udf(
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `compute` to the inputs as an Arrow UDF, returning a struct column with `schema`.

    `compute` receives one Arrow array per input, in chunks of about `chunk_bytes` of the first
    input. Only the inputs are sent to Python and only the results are sent back.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in iter_chunk_slices(columns[0], chunk_bytes):
                results = compute(*(column[chunk] for column in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        F.struct(*inputs)
    )


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls `factory` once per Python worker and caches the result.

    The result is stored in the value of a broadcast variable, which outlives a task but not the job.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def _join_on_row_key(
    docs: DataFrame, results_df: DataFrame, struct_col: str, how: str
) -> DataFrame:
    right_df = results_df.select(F.struct("*").alias(struct_col))
    result = F.col(struct_col)
    condition = result["doc_id"].eqNullSafe(F.col("doc_id")) & (
        result["variant"] == _text_hash()
    )
    return docs.join(
        F.broadcast(right_df) if fits_broadcast(results_df) else right_df,
        condition,
        how,
    )


def _text_hash() -> Column:
    return F.xxhash64("text")


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in names}).drop(
        struct_col
    )
