"""Cluster near duplicates as connected components of the document similarity graph.

Documents with identical word sequences are first reduced to one representative. Representatives
form a candidate pair if they share an LSH bucket, meaning one band of their signatures matches.
Buckets are processed in two passes:

1. Compare each document with the pivot (smallest ID) of each of its buckets. This connects most
   of a near-duplicate cluster at a cost linear in its size.
2. In buckets that still span several components, compare each document outside the largest
   component with all other members. Large buckets are split into tiles of bounded size.

Every candidate pair is therefore either compared or already connected, with no cap on bucket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.components import connected_components
from tickwright.llm.corpus import (
    ensure_unique_ids,
    map_texts,
    checkpoint_and_cleanup,
    select_texts,
)
from tickwright.llm.near.signatures import (
    SIGNATURE_SCHEMA,
    SimilaritySettings,
    compute_signatures,
)
from tickwright.llm.near.verification import verify_candidates
from tickwright.operators.joins import broadcast_if_small, look_up
from tickwright.operators.ranking import top_n_per_key

BLOCK_SHINGLES = 200_000

# Fixed weight added to each document's shingle count, to limit the tiny documents per block.
_DOC_OVERHEAD = 200


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest ID in the connected component, and ``kept`` is true for that
    document. Text is split on ASCII whitespace, and only A-Z are lowercased. Texts that are null or
    contain no words never match. ``block_shingles`` controls tile size without affecting the
    result. Document IDs are resolved by ``corpus.ensure_unique_ids``, and other columns are
    ignored. Empty input produces empty output.
    """
    texts = select_texts(ensure_unique_ids(docs))
    signatures = checkpoint_and_cleanup(
        map_texts(
            texts, lambda batch: compute_signatures(batch, similarity), SIGNATURE_SCHEMA
        )
    )
    deduplicated = checkpoint_and_cleanup(
        top_n_per_key(signatures.where("n_shingles > 0"), ["digest"], "doc_id")
    )

    members = checkpoint_and_cleanup(_candidate_buckets(deduplicated, similarity))
    tiles = _star_tiles(members, block_shingles)
    roots = connected_components(
        verify_candidates(tiles, deduplicated, texts, similarity)
    )
    tiles = _remaining_tiles(_with_component(members, roots), block_shingles)
    merged_roots = connected_components(
        verify_candidates(tiles, deduplicated, texts, similarity)
    )

    labelled = _with_component(
        _with_component(deduplicated, roots), merged_roots, "component"
    )
    groups = look_up(
        signatures, labelled.select("digest", "component"), ["digest"], "left"
    )
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component_id = doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster, preserving all columns."""
    docs = ensure_unique_ids(docs)
    duplicate_ids = checkpoint_and_cleanup(
        near_duplicate_groups(docs, similarity).where("NOT kept").select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        docs["*"]
    )


def _with_component(df: DataFrame, roots: DataFrame, key: str = "doc_id") -> DataFrame:
    joined = df.join(
        broadcast_if_small(roots.withColumnRenamed("node", key)), key, "left"
    )
    return joined.withColumn("component", F.coalesce("root", key)).drop("root")


def _candidate_buckets(
    signatures: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``bucket, band, doc_id, weight, pivot, total`` for buckets with multiple members."""
    band_size = similarity.band_hashes
    bucket_keys = [
        F.xxhash64(
            F.substring("signature", band * band_size + 1, band_size), F.lit(band)
        )
        for band in range(similarity.bands)
    ]
    members = signatures.select(
        "doc_id",
        (F.col("n_shingles") + _DOC_OVERHEAD).alias("weight"),
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"),
        F.sum("weight").alias("total"),
        F.count("*").alias("n"),
    )
    return members.join(
        broadcast_if_small(checkpoint_and_cleanup(buckets.where("n > 1").drop("n"))),
        "bucket",
    )


def _star_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles with a bucket's pivot on the left and a block of its members on the right.

    A pivot-member pair that occurs in several buckets is assigned to only one tile.
    """
    tile = f"min(xxhash64(bucket, pmod(xxhash64(doc_id), ceil(total / {block_shingles})))) AS tile"
    pairs = (
        members.where("doc_id != pivot").groupBy("pivot", "doc_id").agg(F.expr(tile))
    )
    sides = pairs.selectExpr(
        "tile", "stack(2, pivot, true, doc_id, false) AS (doc_id, is_left)"
    )
    return sides.selectExpr(
        "*", "NOT is_left AS is_right", "0 AS band", "doc_id AS component"
    )


def _remaining_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles for all pairs in a bucket, except those within its largest component.

    Documents outside the largest component go in the first (outer) blocks, and those inside it go
    in the remaining (inner) blocks. Each outer block forms a tile with itself and with every later
    block.
    """
    weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.max("weight") / block_shingles).alias("n_inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("n_outer"),
    )
    block = """if(component = largest, n_outer + pmod(xxhash64(doc_id), n_inner),
        pmod(xxhash64(doc_id), n_outer))"""
    partners = (
        "explode(sequence(0L, n_outer + if(component = largest, 0, n_inner) - 1))"
    )
    joined = members.join(
        broadcast_if_small(checkpoint_and_cleanup(buckets.where("n_outer > 0"))),
        "bucket",
    )
    return joined.selectExpr(
        "*", f"{block} AS block", f"{partners} AS partner"
    ).selectExpr(
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
        "band",
        "doc_id",
        "component",
        "block <= partner AS is_left",
        "block >= partner AS is_right",
    )
