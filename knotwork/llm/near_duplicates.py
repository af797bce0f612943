"""Cluster near-duplicate documents using consistent weighted sampling of TF-IDF shingles.

Two texts are linked if their signatures match in an LSH band and their exact weighted Jaccard
similarity meets the threshold. Clusters (classes) are the connected components of those links.
Buckets are never expanded into all pairs, and their size is never capped:

1. Each member is compared with its bucket's pivot, which links most of a group of duplicates.
2. If a bucket still contains several clusters, the members outside the largest one are compared
   with all others, in tiles of bounded size that return only the links that merge clusters.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import component_labels, relabel
from knotwork.functions.columns import ascending
from knotwork.llm.batches import Batches, map_batches, rows_to_batches
from knotwork.llm.corpus_counts import Corpus, text_id
from knotwork.llm.documents import doc_id, pack_row
from knotwork.llm.weighted_sampling import VECTOR_FIELDS, SimilarityConfig
from knotwork.plans.joins import attach, skew_join
from knotwork.plans.partitions import task_count
from knotwork.plans.ranking import first_per_group
from knotwork.plans.staging import discard, staged

_LINKS_SCHEMA = pa.schema({"low": pa.binary(), "high": pa.binary()})

# Fixed per-member overhead, in shingles, used when sizing tiles.
_MEMBER_SHINGLES = 500


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 300_000,
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (its cluster's minimum id) and `class_size` in rows.

    Words are lowercased and ASCII punctuation is ignored. Frequencies are computed over the
    distinct texts in `docs`. `tile_shingles` is the approximate number of shingles per side of a
    tile and does not affect the result.

    Identical texts, including duplicate rows, always share a cluster. Null text is treated as
    empty, and a text without words has no near duplicates. Rows with the same id but dissimilar
    texts are in different clusters, which may share a `class_id`; it is null only if all ids in
    the cluster are null. Other columns are ignored, and empty input yields an empty result.
    """
    members = _label_documents(docs, similarity, tile_shingles)
    clusters = members.groupBy("label").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return skew_join(members, clusters, "label", "left").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 300_000,
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum id, per `near_duplicate_classes` cluster."""
    members = _label_documents(docs, similarity, tile_shingles)
    canonical_ids = first_per_group(
        members, ["label"], ascending("doc_id", "text_id")
    ).select("text_id")
    rows = docs.select(text_id(), doc_id(), pack_row())
    return (
        first_per_group(rows, ["text_id"], ascending("doc_id"))
        .join(canonical_ids, "text_id")
        .select("row.*")
    )


def _label_documents(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return each row's `doc_id`, `text_id` and cluster `label`."""
    corpus = Corpus.of(docs)
    n_texts = corpus.members.select("text_id").distinct().count()
    vectors = staged(
        corpus.describe(
            similarity.shingles,
            lambda _, shingles, doc_freqs: similarity.vector(
                shingles, doc_freqs, n_texts
            ),
            VECTOR_FIELDS,
        ).withColumnRenamed("text_id", "id")
    )
    buckets = staged(_bucket_members(vectors, similarity))
    pivot_links = staged(_pivot_links(buckets, vectors, similarity))
    labels = staged(_merge_labels(vectors.selectExpr("id", "id AS label"), pivot_links))
    labeled = staged(skew_join(buckets.drop("pivot_id"), labels, "id", "left"))
    tile_links = staged(
        _tile_links(_assign_tiles(labeled, tile_shingles), vectors, similarity)
    )
    final_labels = staged(_merge_labels(labels, tile_links)).toDF("text_id", "label")
    discard(vectors, buckets, pivot_links, labels, labeled, tile_links)
    members = skew_join(corpus.members, final_labels, "text_id", "left")
    return members.withColumn("label", F.coalesce("label", "text_id"))


def _merge_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    return labels if links.isEmpty() else relabel(labels, component_labels(links))


def _bucket_members(vectors: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the non-pivot `id`s in each `bucket`, along with the bucket's `pivot_id`.

    The pivot is the member with the lowest unshared (`private`) weight. Any pairing adds at least
    that weight to a member's union, so members that cannot meet the threshold are pruned.
    """
    members = vectors.selectExpr(
        "id", "total", "private", "n_shared", "explode(buckets) AS bucket"
    )
    min_union_weight = F.expr("total + coalesce(pivot.private, 0)")
    pivots = members.groupBy("bucket").agg(
        F.min(F.struct("private", "total", "id")).alias("pivot")
    )
    return (
        skew_join(members, pivots, "bucket", "left")
        .filter(~F.col("id").eqNullSafe(F.col("pivot.id")))
        .filter(similarity.reached(F.col("total") - F.col("private"), min_union_weight))
        .withColumn("load", F.col("n_shared") + _MEMBER_SHINGLES)
        .selectExpr("bucket", "id", "pivot.id AS pivot_id", "load")
    )


def _pivot_links(
    buckets: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Batches:
        pairs = (row.as_py() for batch in batches for row in batch.to_struct_array())
        similar_pairs = (
            p for p in pairs if similarity.holds(p["low_vector"], p["high_vector"])
        )
        return rows_to_batches(similar_pairs, _LINKS_SCHEMA)

    vectors_by_id = vectors.select(
        "id", F.struct("total", "shingles", "weights").alias("vector")
    )
    pairs = buckets.selectExpr("id AS low", "pivot_id AS high").distinct()
    return map_batches(
        attach(pairs, vectors_by_id, "low", "high"), verify_pairs, _LINKS_SCHEMA
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign members of multi-cluster buckets to tiles, flagging where each acts as a `probe`.

    In a bucket's grid, members outside the largest cluster form the rows and all members form the
    columns. Buckets with identical members are deduplicated.
    """
    clusters = members.groupBy("bucket", "label").agg(
        F.sum("load").alias("load"), F.bit_xor(F.xxhash64("id")).alias("cast")
    )
    multi_cluster_buckets = (
        clusters.groupBy("bucket")
        .agg(
            F.max(F.struct("load", "label"))["label"].alias("main"),
            F.ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("n_rows"),
            F.ceil(F.sum("load") / tile_shingles).alias("n_columns"),
            F.bit_xor("cast").alias("cast"),
        )
        .filter("n_rows > 0")
    )
    grids = first_per_group(multi_cluster_buckets, ["cast"], ascending("bucket"))
    return (
        skew_join(members, grids, "bucket")
        .withColumn(
            "own_row", F.expr("if(label = main, NULL, pmod(xxhash64(id), n_rows))")
        )
        .withColumn("own_column", F.expr("pmod(xxhash64(id), n_columns)"))
        .withColumn("tile_row", F.expr("explode(sequence(0L, n_rows - 1))"))
        .withColumn("probe", F.expr("tile_row <=> own_row"))
        .selectExpr(
            "bucket",
            "tile_row",
            "explode(if(probe, sequence(0L, n_columns - 1), array(own_column))) AS tile_column",
            "id",
            "label",
            "probe",
        )
    )


def _tile_links(
    tiles: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compare_members(tile: pa.Table) -> pa.Table:
        members = tile.to_pylist()
        pairs = similarity.links(members)
        links = [
            {"low": members[a]["label"], "high": members[b]["label"]} for a, b in pairs
        ]
        return pa.Table.from_pylist(links, _LINKS_SCHEMA)

    tile_keys = ["bucket", "tile_row", "tile_column"]
    return (
        skew_join(
            tiles,
            vectors.select("id", "total", "n_shared", "shingles", "weights"),
            "id",
        )
        .repartition(task_count(tiles.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_members, "low binary, high binary")
    )
