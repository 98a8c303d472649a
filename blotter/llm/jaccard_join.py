"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

The join uses the recursive Voronoi partitioning in `voronoi`. That cannot start from the whole corpus, because nearly
all documents are at distance 1 from any pivot and would fall in every window. The initial regions are therefore
assigned by prefix filtering: a document joins the region of the first document that shares one of its rarest shingles,
using enough shingles that every similar pair shares a region. Most documents are not assigned to any region.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
)

from blotter.llm.batches import (
    TextBatch,
    TokenBatch,
    counts_to_offsets,
    take_per_group,
    map_text_batches,
    rolling_reduce,
    sorted_unique_per_group,
    to_struct_array,
)
from blotter.llm.corpus import with_lookup
from blotter.llm.voronoi import NUM_PIVOTS, WEIGHT_SQL, join_regions, split_regions
from blotter.operators.components import with_component_totals
from blotter.operators.joins import lookup_join
from blotter.operators.sizing import rows_per_task
from blotter.scratch import materialize, temporary_results

# Minimum overlap between the samples of two similar documents, as a percentage of either document's shingles.
_GUARANTEED_OVERLAP = 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard threshold for near-duplicate matching.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its distinct sequences of
    `shingle_words` words, or a single shingle if it has fewer words. A document without words has an empty set and
    matches nothing. Two sets match if their intersection is at least `percent` percent of their union.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )


def with_duplicate_group(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles` (the shingle set size) and `component_id` (the smallest `doc_id` in the connected component).

    A document with no matches, such as one with null or empty text, gets its own id. Duplicate rows get identical
    results. A document with a null id still connects others, but its id is never used for a group that has other ids.
    """

    def build_group_fields(group: Column) -> Column:
        size = coalesce(group["size"], lit(0))
        component_id = coalesce(group["first"]["doc_id"], col("doc_id"))
        return struct(
            size.cast("long").alias("n_shingles"), component_id.alias("component_id")
        )

    return with_lookup(
        docs, [_content_hash()], _groups(docs, similarity), build_group_fields
    )


def keep_one_per_group(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified row per near-duplicate group, choosing the smallest `doc_id`.

    Documents without words are all kept. Rows with the same id and text are deduplicated.
    """
    representatives = _groups(docs, similarity).filter("first.content = content")
    keys_to_keep = materialize(
        representatives.select(
            struct("first.doc_id", "content").alias("key"), lit(True).alias("is_first")
        )
    )
    unique_rows = docs.select(
        struct("doc_id", _content_hash()).alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    has_no_words = ~coalesce("row.text", lit("")).rlike(r"[^\x20\x09-\x0D]")
    return (
        unique_rows.join(keys_to_keep, "key", "left")
        .filter(col("is_first") | has_no_words)
        .select("row.*")
    )


def _content_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("content")


def _groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `content` hash, shingle set `size` and group's `first` document for each distinct non-blank text."""
    skip_percent = max(0, similarity.percent - _GUARANTEED_OVERLAP)
    with temporary_results(docs.sparkSession) as keep_result:
        sampled = docs.select(
            "doc_id", _content_hash(), _shingles(similarity, skip_percent).alias("set")
        ).filter("set.size > 0")
        unique_texts = materialize(
            sampled.groupBy("content")
            .agg(F.min("doc_id").alias("doc_id"), first("set").alias("set"))
            .select(
                monotonically_increasing_id().alias("node"),
                "content",
                "doc_id",
                "set.*",
            )
        )
        regions = _initial_regions(unique_texts, similarity.percent, skip_percent)
        candidates = materialize(
            unique_texts.select("node", "content").join(regions, "node", "left_semi")
        )
        candidate_texts = (
            docs.select(_content_hash(), "text")
            .join(candidates, "content")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        shingle_sets = materialize(
            candidate_texts.select("node", _shingles(similarity).alias("set")).select(
                "node", "set.*"
            )
        )

        first_doc = F.min(
            struct(isnull("doc_id").alias("unnamed"), "doc_id", "content")
        )
        edges = _find_similarity_edges(
            regions, shingle_sets, similarity.percent
        ).distinct()
        groups = with_component_totals(
            unique_texts.drop("elements"), "node", edges, first=first_doc
        )
        return keep_result(groups.select("content", "size", "first"))


def _find_similarity_edges(
    regions: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges that connect the similar shingle sets in each region."""
    small_regions, oversized_regions = _split_by_weight(regions)
    if oversized_regions.isEmpty():
        return join_regions(small_regions.join(shingle_sets, "node"), percent)

    # Reassign using full sets: samples cannot distinguish near-duplicates from documents that only share a long passage.
    reassigned_regions, oversized_regions = _split_by_weight(
        _initial_regions(
            materialize(shingle_sets.join(oversized_regions, "node", "left_semi")),
            percent,
        )
    )
    region_sets = (
        small_regions.unionByName(reassigned_regions)
        .join(shingle_sets, "node")
        .select("region", "node", "elements")
    )
    if oversized_regions.isEmpty():
        return join_regions(region_sets, percent)

    subregions, split_edges = split_regions(
        materialize(oversized_regions.join(shingle_sets, "node")), percent
    )
    return join_regions(region_sets.unionByName(subregions), percent).unionByName(
        split_edges
    )


def _split_by_weight(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into members of regions that fit in one task and members of oversized regions."""
    is_oversized = expr(
        f"sum({WEIGHT_SQL}) > {rows_per_task(regions.sparkSession)} AND count(*) > {NUM_PIVOTS}"
    )
    oversized_regions = materialize(
        regions.groupBy("region").agg(is_oversized.alias("crowded")).filter("crowded")
    )
    return tuple(
        lookup_join(regions.drop("size"), oversized_regions, ["region"], how)
        for how in ("left_anti", "left_semi")
    )


def _initial_regions(
    shingle_sets: DataFrame, percent: int, skip_percent: int = 0
) -> DataFrame:
    """Assign regions so that every similar pair shares one, returning `region`, `node`, `size` and `oddness`.

    A set's `elements` may omit the largest `skip_percent` percent of its hashes. Similar sets then still overlap by at
    least `percent - skip_percent` percent of either set's size. With elements ranked by descending frequency, their
    rarest shared element has a rank of at least that overlap in both sets, so both are assigned to the region of the
    first node that contains it.
    """
    postings = shingle_sets.select("node", "size", explode("elements").alias("element"))
    aggregations = (
        count("*").alias("holders"),
        F.min("node").alias("region"),
        F.min("size").alias("smallest"),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "element")
    prefix_filter = f"100L * rank >= {percent - skip_percent}L * size"
    if not skip_percent:
        prefix_filter += (
            f" AND {100 + percent}L * rank >= {percent}L * (size + smallest)"
        )

    with temporary_results(shingle_sets.sparkSession) as keep_result:
        shared_elements = materialize(
            postings.groupBy("element").agg(*aggregations).filter("holders > 1")
        )
        ranked = lookup_join(postings, shared_elements, ["element"]).withColumn(
            "rank", row_number().over(frequency_window)
        )
        unshared_fraction = (1 - F.max("rank") / col("size")).alias("oddness")
        return keep_result(
            ranked.filter(prefix_filter)
            .groupBy("region", "node", "size")
            .agg(unshared_fraction)
        )


def _shingles(similarity: SimilarityConfig, skip_percent: int = 0) -> Column:
    """Return the full shingle set `size` and its hashed `elements`, omitting the largest `skip_percent` percent."""
    width = similarity.shingle_words

    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = _pad_short_texts(TextBatch(pc.ascii_lower(texts)).words(), width)
        rows, starts = words.windows(width)
        hashes, sizes = sorted_unique_per_group(
            rolling_reduce(words.hashes, width)[starts],
            np.bincount(rows, minlength=len(texts)),
        )
        return to_struct_array(
            size=sizes.astype(np.int32),
            elements=take_per_group(hashes, sizes, sizes - sizes * skip_percent // 100),
        )

    return map_text_batches(hash_shingles, "size int, elements array<long>")


def _pad_short_texts(words: TokenBatch, width: int) -> TokenBatch:
    """Zero-pad texts that have at least one word but too few for a full shingle."""
    counts = np.diff(words.bounds)
    pad_counts = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    hashes = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_counts), 0)
    return words._replace(hashes=hashes, bounds=counts_to_offsets(counts + pad_counts))
