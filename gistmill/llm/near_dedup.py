"""Cluster near-duplicate documents using similarity sketches, LSH banding and exact verification.

No step enumerates all pairs in a bucket.

1. Compute a sketch of every text, and collapse exact duplicates into one node.
2. Bucket nodes by band key. Buckets with the same minimum node, their pivot, are merged into one
   neighbourhood, so a node is shuffled once per neighbourhood rather than once per band.
3. Split neighbourhoods into blocks of bounded size. Each task takes a block plus its pivot and
   verifies just enough edges to connect the similar nodes. This resolves a near-duplicate cluster
   of any size, since its blocks are connected through the pivot.
4. A multi-block neighbourhood may still be disconnected, usually because its nodes share only one
   passage. Prune nodes with too many unique shingles to reach the threshold. Compare the remaining
   nodes outside the largest component against all others, one pair of blocks per task.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.llm.arrays import list_array, sizes_to_offsets
from gistmill.llm.frames import (
    ROW_KEY,
    apply_arrow_udf,
    enrich_with_results,
    find,
    select_distinct_by_row_key,
    join_results,
    exclude_by_row_key,
)
from gistmill.llm.shingles import (
    band_keys,
    find_similar_pairs,
    shingle_hashes,
    similarity_sketches,
)
from gistmill.operators.components import connected_components
from gistmill.storage.workspace import materialize

# Fixed per-node overhead, in shingles, added to a node's shingle count when sizing blocks.
_NODE_SHINGLES = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: the number of consecutive words in a shingle.
        threshold: the minimum Jaccard similarity for an edge between two shingle sets.
        n_bands: the number of LSH bands. A pair with similarity s is missed with probability about
            `(1 - s ** band_bins) ** n_bands`: by default 3 in a million at 0.8, and negligible
            from 0.85. A lower threshold needs more or narrower bands.
        block_shingles: the mean size, in shingles, of the blocks that a task verifies.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 42
    band_bins: int = 6
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        counts = (self.shingle_words, self.n_bands, self.band_bins, self.block_shingles)
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError("The threshold must be in (0, 1] and all counts positive")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add the `n_shingles`, `component_id` and `kept` columns.

    Similar documents share an edge, and `component_id` is the minimum `doc_id` in their connected
    component. The document with that id is marked `kept`. Null text and text without words have no
    shingles and no edges. Rows that share an id are compared by their own texts, and identical rows
    get identical results. Rows with a null id have no edges, get a null component, and are kept.
    """

    def build_output(result: Column) -> Column:
        fields = (result[name].alias(name) for name in ("n_shingles", "component_id"))
        return F.struct(
            *fields, result["component_id"].eqNullSafe(result["doc_id"]).alias("kept")
        )

    return enrich_with_results(docs, _find_components(docs, similarity), build_output)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks `kept`, with only the input columns.

    Rows with the same id and text are deduplicated to one row.
    """
    components = _find_components(docs, similarity)
    is_kept = F.col("component_id").eqNullSafe(F.col("doc_id"))
    duplicate_keys = components.filter(is_kept & (F.col("n_rows") > 1))
    unique_docs = exclude_by_row_key(
        docs, components.filter(~is_kept | (F.col("n_rows") > 1))
    )
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(select_distinct_by_row_key(docs, duplicate_keys))
    )


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a work table with the `n_rows`, `n_shingles` and `component_id` of each `ROW_KEY`."""

    def compute_components(texts: DataFrame) -> DataFrame:
        sketches = materialize(_compute_sketches(texts, similarity), "sketches")
        nodes = materialize(_build_nodes(sketches), "nodes")
        labels = _label_nodes(texts, nodes, similarity)
        labelled = nodes.join(labels, "node", "left").select(
            "digest", "doc_id", F.coalesce("component", "node").alias("component")
        )
        min_ids = labelled.groupBy("component").agg(F.min("doc_id").alias("least"))
        by_digest = labelled.join(materialize(min_ids, "least-ids"), "component")
        row_counts = sketches.groupBy(*ROW_KEY, "digest", "n_shingles").agg(
            F.count("*").alias("n_rows")
        )
        return row_counts.join(
            by_digest.select("digest", "least"), "digest", "left"
        ).select(
            *ROW_KEY,
            "n_rows",
            "n_shingles",
            F.coalesce("least", "doc_id").alias("component_id"),
        )

    return find(docs, compute_components, "components")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's `n_shingles`, `bands` and text `digest` (null if it cannot have edges)."""
    n_bands = similarity.n_bands
    n_bins = similarity.n_bands * similarity.band_bins

    def sketch_chunk(chunk: pa.Array) -> list:
        hashes, sizes = shingle_hashes(chunk, similarity.shingle_words)
        keys = band_keys(similarity_sketches(hashes, sizes, n_bins), n_bands)
        digests = map(
            xxhash.xxh3_128_digest, chunk.cast(pa.binary()).fill_null(b"").to_pylist()
        )
        return [
            sizes,
            list_array(keys.ravel(), n_bands * np.arange(len(chunk) + 1)),
            list(digests),
        ]

    fields = apply_arrow_udf(
        sketch_chunk, "n_shingles long, bands array<long>, digest binary", "text"
    )
    sketches = texts.select(*ROW_KEY, fields.alias("sketch")).select(
        *ROW_KEY, "sketch.*"
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return sketches.withColumn("digest", F.when(is_eligible, F.col("digest")))


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Create one `node` per distinct text, with the minimum `doc_id` for that text."""
    first_values = (
        F.first(name).alias(name) for name in ("variant", "n_shingles", "bands")
    )
    by_digest = sketches.filter(F.col("digest").isNotNull()).groupBy("digest")
    deduplicated = by_digest.agg(F.min("doc_id").alias("doc_id"), *first_values)
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _label_nodes(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each `node` that has at least one edge."""
    members = materialize(_build_neighbourhoods(nodes), "neighbourhoods")
    node_texts = materialize(_get_node_texts(texts, nodes, members), "node-texts")
    edges = _verify_candidates(
        _build_pivot_tiles(members, similarity), node_texts, similarity
    )
    labels = materialize(connected_components(edges), "labels")

    unresolved = materialize(
        _find_unresolved_members(members, labels, similarity), "unsettled"
    )
    if unresolved.isEmpty():
        return labels
    candidates = materialize(
        _filter_candidates(unresolved, node_texts, similarity), "linkable"
    )
    extra_edges = _verify_candidates(
        _build_block_pair_tiles(candidates, similarity), node_texts, similarity
    )
    if extra_edges.isEmpty():
        return labels
    return materialize(connected_components(edges.union(extra_edges)), "labels")


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Pair each `pivot` with every `node` in its buckets, including the pivot itself."""
    node_buckets = nodes.select(
        "node", "n_shingles", F.explode("bands").alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    # Materialize the pivots to get a plain join, in which Spark can split skewed keys.
    pivots = materialize(buckets.filter(F.col("n") > 1), "pivots").hint("shuffle_hash")
    return (
        node_buckets.join(pivots, "bucket")
        .select("pivot", "node", "n_shingles")
        .distinct()
    )


def _get_node_texts(
    texts: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    member_keys = nodes.join(members.select("node").distinct(), "node").select(
        *ROW_KEY, "node"
    )
    return (
        join_results(texts, materialize(member_keys, "wanted"))
        .select("node", "text")
        .distinct()
    )


def _build_pivot_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build single-block tiles, replicating the pivot to every block of its neighbourhood."""
    block_counts = members.groupBy("pivot").agg(
        _n_blocks(_total_size(), similarity).alias("n")
    )
    is_pivot = F.col("node") == F.col("pivot")
    blocks = F.when(is_pivot, _index_range(F.col("n"))).otherwise(
        F.array(_assign_block(F.col("n")))
    )
    assigned = members.join(materialize(block_counts, "sizes"), "pivot").withColumn(
        "low", F.explode(blocks)
    )
    return assigned.withColumns({"high": F.col("low"), "component": F.col("node")})


def _find_unresolved_members(
    members: DataFrame, labels: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of disconnected multi-block neighbourhoods, with their `component`."""
    labelled = members.join(labels, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    is_unresolved = (_n_blocks(_total_size(), similarity) > 1) & (
        F.min("component") < F.max("component")
    )
    pivots = (
        labelled.groupBy("pivot").agg(is_unresolved.alias("is_open")).filter("is_open")
    )
    return labelled.join(materialize(pivots, "open-pivots"), "pivot", "left_semi")


def _filter_candidates(
    members: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that share enough shingles with other members to reach the threshold."""

    def hash_shingles(chunk: pa.Array) -> list[pa.Array]:
        hashes, sizes = shingle_hashes(chunk, similarity.shingle_words)
        return [list_array(hashes.view(np.int64), sizes_to_offsets(sizes))]

    texts = node_texts.join(members, "node", "left_semi")
    shingle_sets = texts.select(
        "node",
        apply_arrow_udf(hash_shingles, "all array<long>", "text").alias("hashes"),
    )
    by_shingle = shingle_sets.select(
        "node", F.explode("hashes.all").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    ).filter(F.col("n") == 1)
    counted = members.join(unique_shingles.groupBy("node").count(), "node", "left")
    n_shingles = F.col("n_shingles")
    threshold = similarity.exact_threshold
    n_shared = n_shingles - F.coalesce("count", F.lit(0))
    return counted.filter(
        n_shared * threshold.denominator >= n_shingles * threshold.numerator
    )


def _build_block_pair_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that cover every pair of members in a neighbourhood that is not yet connected.

    Nodes outside the largest component are assigned to the first `n_loose` of the `n` blocks.
    Each tile is a pair of blocks, at least one of which is among those first `n_loose`.
    """
    component_sizes = members.groupBy("pivot", "component").agg(
        _total_size().alias("size")
    )
    n_loose = _n_blocks(F.sum("size") - F.max("size"), similarity)
    block_counts = component_sizes.groupBy("pivot").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        n_loose.alias("n_loose"),
        (n_loose + _n_blocks(F.max("size"), similarity)).alias("n"),
    )
    block_counts = materialize(block_counts.filter(F.col("n_loose") > 0), "sizes")

    outside_largest = F.col("component") != F.col("largest")
    n = F.col("n")
    n_loose = F.col("n_loose")
    own_block = F.when(outside_largest, _assign_block(n_loose)).otherwise(
        n_loose + _assign_block(n - n_loose)
    )
    other_blocks = F.array_remove(
        _index_range(F.when(outside_largest, n).otherwise(n_loose)), F.col("own")
    )
    assigned = members.join(block_counts, "pivot").withColumn("own", own_block)
    return assigned.withColumn("other", F.explode(other_blocks)).select(
        "pivot",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        "node",
        "component",
    )


def _total_size() -> Column:
    return F.sum(F.col("n_shingles") + _NODE_SHINGLES)


def _n_blocks(n_shingles: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(n_shingles / similarity.block_shingles)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _index_range(n: Column) -> Column:
    return F.sequence(F.lit(0), n - 1)


def _verify_candidates(
    tiles: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a work table of edges that connect all similar nodes within each tile."""
    by_tile = tiles.join(node_texts, "node").groupBy("pivot", "low", "high")

    def find_edges(tile: pa.Table) -> pa.Table:
        shingle_words = similarity.shingle_words
        threshold = similarity.exact_threshold
        texts = tile["text"].combine_chunks()
        components = tile["component"].to_numpy()
        pairs = list(find_similar_pairs(texts, components, shingle_words, threshold))
        endpoints = tile["node"].to_numpy()[np.array(pairs, int).reshape(-1, 2)]
        return pa.table(list(endpoints.T), ["a", "b"])

    return materialize(by_tile.applyInArrow(find_edges, "a long, b long"), "links")
