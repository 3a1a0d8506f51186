"""Cluster near-duplicate documents using DartMinHash LSH with exact similarity verification.

Two texts share an edge if the weighted Jaccard similarity of their word shingles meets a threshold,
and clusters are the connected components. No step enumerates all pairs in an LSH bucket:

1. Identical texts are collapsed into one node, and each node gets the band keys of its signature.
2. Buckets with two or more nodes are merged into candidate groups, so that a cluster of near
   duplicates is processed roughly once instead of once per band.
3. Each group is split into slices of bounded size, all including the group's most central node (its
   hub). A task verifies one slice exactly, resolving all small groups and most of any huge cluster.
4. If a sliced group still has several clusters, nodes with too many unshared shingles are pruned
   and slices of the remaining nodes are compared pairwise, except within the largest cluster.

Every pair that shares a band is therefore compared, proven dissimilar, or already in one cluster.

Null text is treated as empty, and a text with no words matches only identical texts. Null ids sort
last. Empty input produces an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from coachyard.llm.arrays import list_array, lengths_to_offsets, struct_array
from coachyard.llm.dart_minhash import band_keys, dart_minhash
from coachyard.llm.shingles import build_shingle_bags, find_spanning_edges, units
from coachyard.llm.tables import (
    MAX_DOC_ID,
    doc_sort_key,
    text_digest,
    text_or_empty,
    unwrap_row,
    wrap_row,
)
from coachyard.llm.workers import sliced_udf
from coachyard.operators.graph import connected_components
from coachyard.operators.joins import lookup
from coachyard.scratch import materialize, materialize_bulk

# Fixed overhead added to each node's shingle count, which caps the number of nodes per slice.
_LOAD_PER_NODE = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters.

    With the default bands, a pair with similarity 0.8 has a false negative rate of three in a
    million. ``slice_shingles`` controls the size of the comparison tasks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    slice_shingles: int = 200_000


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def cluster_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's lowest id) and ``class_size`` for each row."""
    nodes_df = _cluster_nodes(docs_df, config)
    clusters_df = nodes_df.groupBy("label").agg(
        nullif(F.min("doc"), lit(MAX_DOC_ID)).alias("class_id"),
        F.sum("copies").alias("class_size"),
    )
    clustered_df = lookup(nodes_df, materialize(clusters_df), "label")
    assignments_df = clustered_df.select("digest", "class_id", "class_size")
    digests_df = docs_df.select("doc_id", text_digest())
    return lookup(digests_df, assignments_df, "digest").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep each cluster's row with the lowest ``doc_id`` unchanged, breaking ties by text hash."""
    representatives_df = (
        _cluster_nodes(docs_df, config)
        .groupBy("label")
        .agg(F.min(struct("doc", "digest")).alias("keeper"))
        .select("keeper.*")
    )
    return unwrap_row(
        docs_df.select(doc_sort_key().alias("doc"), text_digest(), wrap_row())
        .join(representatives_df, ["doc", "digest"], "left_semi")
        .dropDuplicates(["doc", "digest"])
    )


def _cluster_nodes(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``digest``, lowest ``doc``, ``copies`` and cluster ``label`` per distinct text."""
    if not 0 < config.threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts_df = docs_df.select(
        doc_sort_key().alias("doc"),
        text_digest(),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    nodes_df = _build_node_sketches(texts_df, config)
    members_df = materialize_bulk(
        _assign_candidate_groups(nodes_df)
        .join(texts_df, ["doc", "digest"])
        .dropDuplicates(["doc", "digest", "group"])
        .withColumn("slices", _count_slices(col("load"), config))
        .select("group", "slices", "node", "is_hub", "shingles", "text")
    )
    assigned_slice = array(pmod(xxhash64("node"), col("slices")))
    all_slices = sequence(lit(0).cast("long"), col("slices") - 1)
    tile = explode(when(col("is_hub"), all_slices).otherwise(assigned_slice))
    components_df = connected_components(
        _find_similarity_edges(
            members_df.withColumn("label", col("node")).withColumn("tile", tile), config
        )
    )
    sliced_df = members_df.where("slices > 1")
    if not sliced_df.isEmpty():
        tiles_df = _build_candidate_tiles(
            _join_component_labels(sliced_df, components_df), config
        )
        extra_edges_df = materialize(_find_similarity_edges(tiles_df, config))
        if not extra_edges_df.isEmpty():
            components_df = connected_components(
                components_df.toDF("a", "b").union(extra_edges_df)
            )
    return _join_component_labels(
        nodes_df.select("node", "digest", "doc", "copies"), components_df
    )


def _join_component_labels(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    return nodes_df.join(components_df, "node", "left").withColumn(
        "label", coalesce("component", "node")
    )


def _build_node_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_sketches(batch: pa.Array) -> pa.Array:
        bags = build_shingle_bags(batch, config.shingle_words)
        shingle_counts = bags.totals.astype(np.int64)
        signatures = dart_minhash(bags, config.bands * config.band_size)
        keys = band_keys(signatures[shingle_counts > 0], config.bands)
        bands = list_array(
            keys.ravel(), lengths_to_offsets((shingle_counts > 0) * config.bands)
        )
        return struct_array(shingles=shingle_counts, bands=bands)

    sketch_udf = sliced_udf(
        texts_df.sparkSession, compute_sketches, "shingles long, bands array<long>"
    )
    return materialize_bulk(
        texts_df.select("doc", "digest", sketch_udf("text").alias("sketch"))
        .groupBy("digest")
        .agg(
            F.min("doc").alias("doc"),
            count("*").alias("copies"),
            first("sketch").alias("sketch"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "doc",
            "copies",
            "sketch.*",
        )
    )


def _assign_candidate_groups(nodes_df: DataFrame) -> DataFrame:
    """Return the nodes in each candidate ``group``, with its ``load`` and an ``is_hub`` flag.

    Each bucket is assigned to a single group, identified by the lowest node that shares a band with
    the bucket's lowest node.
    """
    bands_df = nodes_df.select("node", explode("bands").alias("band"))
    buckets_df = bands_df.groupBy("band").agg(
        F.min("node").alias("head"), count("*").alias("mates")
    )
    star_edges_df = materialize(
        lookup(bands_df, materialize(buckets_df.where("mates > 1")), "band", "inner")
        .groupBy("node", "head")
        .agg(F.sum("mates").alias("mates"))
    )
    head_groups_df = star_edges_df.groupBy(col("node").alias("head")).agg(
        F.min("head").alias("group")
    )
    members_df = materialize(
        lookup(star_edges_df, materialize(head_groups_df), "head", "inner")
        .join(nodes_df.select("node", "doc", "digest", "shingles"), "node")
        .groupBy("node", "doc", "digest", "shingles", "group")
        .agg(F.sum("mates").alias("mates"))
    )
    group_stats_df = members_df.groupBy("group").agg(
        _estimate_load().alias("load"),
        F.max(struct("mates", "node"))["node"].alias("hub"),
    )
    joined_df = lookup(members_df, materialize(group_stats_df), "group", "inner")
    return joined_df.withColumn("is_hub", expr("node = hub"))


def _estimate_load() -> Column:
    return F.sum(col("shingles") + _LOAD_PER_NODE)


def _build_candidate_tiles(
    members_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build slice pairs (``tile``) covering every node pair that could still merge two clusters."""
    unit_hashes_udf = sliced_udf(
        members_df.sparkSession,
        lambda batch: list_array(
            *units(build_shingle_bags(batch, config.shingle_words))
        ),
        "array<long>",
    )
    unshared_counts_df = (
        members_df.select(
            "group", "node", explode(unit_hashes_udf("text")).alias("unit")
        )
        .groupBy("group", "unit")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("group", "node")
        .agg(count("*").alias("private"))
    )
    shared_ratio = (col("shingles") - zeroifnull("private")) / col("shingles")
    candidates_df = materialize_bulk(
        members_df.join(unshared_counts_df, ["group", "node"], "left")
        .where(shared_ratio >= config.threshold)
        .select("group", "node", "label", "shingles", "text")
    )
    largest_cluster = F.max(struct("load", "label"))
    group_stats_df = (
        candidates_df.groupBy("group", "label")
        .agg(_estimate_load().alias("load"))
        .groupBy("group")
        .agg(
            largest_cluster["label"].alias("main"),
            _count_slices(largest_cluster["load"], config).alias("main_slices"),
            _count_slices(F.sum("load") - largest_cluster["load"], config).alias(
                "others"
            ),
        )
        .where("others > 0")
    )
    # The largest cluster's slices are numbered last and paired only with slices of other clusters.
    assigned_slice_expr = "IF(label = main, others + pmod(xxhash64(node), main_slices), pmod(xxhash64(node), others))"
    paired_slice_expr = (
        "explode(sequence(0L, others + IF(label = main, 0, main_slices) - 1))"
    )
    return (
        lookup(candidates_df, materialize(group_stats_df), "group", "inner")
        .selectExpr(
            "group",
            "label",
            "text",
            f"{assigned_slice_expr} AS own",
            f"{paired_slice_expr} AS met",
        )
        .withColumn("tile", expr("shiftleft(least(own, met), 32) + greatest(own, met)"))
    )


def _count_slices(load: Column, config: SimilarityConfig) -> Column:
    return ceil(load / config.slice_shingles)


def _find_similarity_edges(tiles_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges ``(a, b)`` between the labels of similar texts within each group and tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(tile["text"].combine_chunks(), config.shingle_words)
        pairs = np.array(
            list(find_spanning_edges(bags, config.threshold)), np.int64
        ).reshape(-1, 2)
        a, b = tile["label"].to_numpy()[pairs.T]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return (
        tiles_df.select("group", "tile", "label", "text")
        .groupBy("group", "tile")
        .applyInArrow(find_tile_edges, "a long, b long")
    )
