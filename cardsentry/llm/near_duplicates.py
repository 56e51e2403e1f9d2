"""Near-duplicate clustering: generate candidates with tensored MinHash LSH, then verify them on full shingle sets.

1. Documents with identical shingle sets are deduplicated first, so exact duplicates add no further cost.
2. LSH bucket keys are built only from collections shared with another document.
3. Each bucket's most typical member becomes its pivot. Buckets with the same pivot form a *star*, so any two
   documents that share a bucket also share a star. Candidate pairs are never enumerated.
4. Stars are verified in blocks of bounded size that each include the pivot. Only spanning edges are emitted.
5. In a multi-block star, members that are neither connected to the pivot nor pruned by an exact bound are also
   compared with the other blocks, so blocking loses no candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType

from cardsentry.llm.components import connected_components
from cardsentry.llm.minhash import MinHash
from cardsentry.llm.rows import DOC_KEY, doc_key_columns, join_packed, alias_columns
from cardsentry.llm.workers import map_texts
from cardsentry.operators.joins import join_on_keys
from cardsentry.schemas import LONG, build_schema
from cardsentry.sources.scratch import materialize

# Approximate block capacity. A document takes one slot, plus one for every ``SHINGLES_PER_SLOT`` shingles.
BLOCK_SLOTS = 2048
SHINGLES_PER_SLOT = 512

_SKETCH_SCHEMA = build_schema(
    n_shingles=LONG, fingerprint=BinaryType(), collections=ArrayType(LONG)
)
_EDGE_SCHEMA = build_schema(node=LONG, parent=LONG)


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_slots: int = BLOCK_SLOTS
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each input row. The component
    id is the component's smallest ``doc_id``, and that document is marked as kept. The similarity threshold is
    inclusive. Rows with no words or a null id are never linked and always kept. Duplicate rows get identical
    results, and different texts with the same id may merge their components. Other columns are ignored.
    """
    sketch = map_texts(minhash.sketch, _SKETCH_SCHEMA).alias("sketch")
    sketches = materialize(
        docs.select(*alias_columns(doc_key_columns()), sketch).select(
            *DOC_KEY, "sketch.*"
        )
    )
    distinct_sketches = materialize(
        sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("fingerprint", "collections")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_rows"))
    )
    components = _find_verified_components(
        docs, _stars(distinct_sketches), minhash, block_slots
    )
    duplicates = _with_component_id(
        distinct_sketches, components, "doc_id", "label"
    ).where("n_rows > 1 OR label != doc_id")
    labelled = join_on_keys(
        sketches,
        materialize(duplicates.select("fingerprint", "label")),
        ["fingerprint"],
        "left",
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("label", "doc_id"))
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return labelled.select(
        *DOC_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates``, deduplicated by id and text, with columns unchanged."""
    key_counts = group_near_duplicates(docs, minhash).groupBy(*DOC_KEY, "kept").count()
    duplicate_keys = materialize(
        key_counts.where("NOT kept OR count > 1").drop("count")
    )
    deduplicated = join_packed(docs, doc_key_columns(), duplicate_keys, "left_anti")
    if not (repeated_keys := duplicate_keys.where("kept")).isEmpty():
        deduplicated = deduplicated.union(
            join_packed(
                docs, doc_key_columns(), repeated_keys, "left_semi"
            ).dropDuplicates(list(DOC_KEY))
        )
    return deduplicated.select("row.*")


def _stars(distinct_sketches: DataFrame) -> DataFrame:
    """Return a (``pivot``, ``doc_id``) row for every member of each pivot's buckets, including the pivot itself."""
    collections = distinct_sketches.select(
        "doc_id", explode("collections").alias("collection")
    )
    shared_collections = materialize(
        collections.groupBy("collection").count().where("count > 1")
    )
    # Score by collection frequency: the source of a near-duplicate cluster has the most widely shared collections.
    candidates = materialize(
        join_on_keys(collections, shared_collections, ["collection"], "inner")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("collection")).alias("collections"),
            F.sum("count").alias("typicality"),
        )
        .where(size("collections") > 1)
    )
    bucket_members = (
        candidates.selectExpr("*", "posexplode(collections) AS (place, one)")
        .selectExpr(
            "*", "explode(slice(collections, place + 2, size(collections))) AS other"
        )
        .select("doc_id", "typicality", xxhash64("one", "other").alias("bucket"))
    )
    pivot = F.max(struct("typicality", "doc_id"))["doc_id"].alias("pivot")
    pivots = (
        bucket_members.groupBy("bucket")
        .agg(pivot, count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )
    # Force a sort-merge join: Catalyst underestimates the exploded keys and would broadcast them.
    # AQE splits the skewed buckets.
    return materialize(
        bucket_members.join(materialize(pivots).hint("merge"), "bucket")
        .select("pivot", "doc_id")
        .distinct()
    )


def _find_verified_components(
    docs: DataFrame, stars: DataFrame, minhash: MinHash, block_slots: int
) -> DataFrame:
    """Map each document with a verified near duplicate to the smallest id in its connected component."""
    texts = docs.select(col("doc_id").cast("long"), "text")
    candidates = join_on_keys(
        texts, materialize(stars.select("doc_id").distinct()), ["doc_id"], "left_semi"
    )
    shingles = map_texts(
        lambda text: minhash.shingles(text).view(np.int64), ArrayType(LONG)
    )
    shingle_sets = candidates.select("doc_id", shingles.alias("shingles")).withColumn(
        "size", size("shingles").cast("long")
    )
    shingle_sets = materialize(shingle_sets).where("size > 0")

    members = stars.join(shingle_sets, "doc_id")
    large_stars = materialize(
        _block_counts(members, block_slots, "n_blocks").where("n_blocks > 1")
    )
    members_with_counts = (
        join_on_keys(stars, large_stars, ["pivot"], "left")
        .fillna({"n_blocks": 1})
        .join(shingle_sets, "doc_id")
    )
    block_ids = when(expr("doc_id = pivot"), _all_block_ids("n_blocks")).otherwise(
        array(_assign_block_id("n_blocks"))
    )
    blocks = members_with_counts.select(
        "pivot",
        explode(block_ids).alias("block"),
        col("doc_id").alias("label"),
        "shingles",
    )
    components = connected_components(_find_edges_within_blocks(blocks, minhash))
    if large_stars.isEmpty():
        return components

    large_star_members = join_on_keys(
        stars, large_stars.select("pivot"), ["pivot"], "left_semi"
    )
    large_star_members = materialize(
        _with_component_id(
            _with_component_id(large_star_members, components, "pivot", "pivot_label"),
            components,
            "doc_id",
            "label",
        )
    )
    unresolved_pivots = materialize(
        large_star_members.where("label != pivot_label").select("pivot").distinct()
    )
    if unresolved_pivots.isEmpty():
        return components
    remaining_candidates = _prune_candidates(
        join_on_keys(large_star_members, unresolved_pivots, ["pivot"], "left_semi"),
        shingle_sets,
        minhash,
    )
    cross_block_edges = _find_edges_within_blocks(
        _build_cross_block_pairs(remaining_candidates, shingle_sets, block_slots),
        minhash,
    )
    return (
        components
        if cross_block_edges.isEmpty()
        else connected_components(components.union(cross_block_edges))
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members whose Jaccard upper bound, given the smallest set size in their star, meets the threshold.

    A shingle unique to one member cannot be part of any intersection. This prunes, in linear time, large groups of
    documents that share only boilerplate or that each contain different edits of the same source.
    """
    member_sets = shingle_sets.join(members, "doc_id", "left_semi")
    unshared_counts = (
        member_sets.select("doc_id", "size", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_own"))
    )
    sizes = member_sets.groupBy("doc_id").agg(
        F.min("size").alias("size"), F.sum("size").alias("n_held")
    )
    bounds = sizes.join(unshared_counts, "doc_id", "left").selectExpr(
        "doc_id", "size", "n_held - coalesce(n_own, 0) AS n_shared"
    )
    members_with_bounds = materialize(members.join(bounds, "doc_id"))
    min_sizes = materialize(
        members_with_bounds.groupBy("pivot").agg(F.min("size").alias("smallest"))
    )
    could_match = minhash.is_reached(
        col("n_shared"), col("size") + greatest("smallest", "n_shared")
    )
    return materialize(
        join_on_keys(members_with_bounds, min_sizes, ["pivot"], "inner")
        .where(could_match)
        .select(*members.columns)
    )


def _build_cross_block_pairs(
    members: DataFrame, shingle_sets: DataFrame, block_slots: int
) -> DataFrame:
    """Build tiles that pair each block of a star's unmatched members with each block of all its members.

    A member is unmatched if it is outside the pivot's connected component.
    """
    is_unmatched = expr("label != pivot_label")
    member_sets = members.join(shingle_sets, "doc_id")
    block_counts = _block_counts(member_sets, block_slots, "n_blocks").join(
        _block_counts(member_sets.where(is_unmatched), block_slots, "n_stray_blocks"),
        "pivot",
    )
    members_with_counts = join_on_keys(
        members, materialize(block_counts), ["pivot"], "inner"
    ).join(shingle_sets, "doc_id")
    tiles_per_row = col("n_blocks")
    member_tiles = transform(
        _all_block_ids("n_stray_blocks"),
        lambda row: row * tiles_per_row + _assign_block_id("n_blocks"),
    )
    unmatched_tiles = transform(
        _all_block_ids("n_blocks"),
        lambda column: _assign_block_id("n_stray_blocks") * tiles_per_row + column,
    )
    tiles = when(is_unmatched, array_union(member_tiles, unmatched_tiles)).otherwise(
        member_tiles
    )
    return members_with_counts.select(
        "pivot", explode(tiles).alias("block"), "label", "shingles"
    )


def _find_edges_within_blocks(blocks: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare full shingle sets within each block, and materialize an edge for each label merged into a smaller one."""

    def find_edges(block: pa.Table) -> pa.Table:
        labels = block["label"].to_numpy()
        merged = minhash.merge_labels(labels, block["shingles"].to_numpy())
        return pa.table(
            {"node": labels[merged != labels], "parent": merged[merged != labels]}
        )

    return materialize(
        blocks.groupBy("pivot", "block").applyInArrow(find_edges, _EDGE_SCHEMA)
    )


def _block_counts(members: DataFrame, block_slots: int, output_col: str) -> DataFrame:
    slots = least(1 + col("size") / SHINGLES_PER_SLOT, lit(block_slots / 4))
    return members.groupBy("pivot").agg(
        ceil(F.sum(slots) / block_slots).alias(output_col)
    )


def _assign_block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks_col)


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _with_component_id(
    df: DataFrame, components: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the smallest id in the connected component containing each row's ``id_col``."""
    joined = join_on_keys(df, components.toDF(id_col, output_col), [id_col], "left")
    return joined.withColumn(output_col, coalesce(output_col, id_col))
