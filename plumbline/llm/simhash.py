"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are grouped into tiles by popcount. Exact Hamming distances are computed for
each pair of tiles, unless their popcounts differ by more than the radius: the popcount difference
is a lower bound on the Hamming distance.

This prunes about half of the tile pairs, but the rest would still be quadratic in the corpus size.
A large corpus is therefore first split by blocking key into overlapping, fixed-size *zones*, such
that any two fingerprints within the radius share a zone, and each zone is tiled separately.
Neither step introduces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plumbline.llm.components import (
    EDGES_PER_TASK,
    connected_components,
    min_component_labels,
)
from plumbline.llm.kernels import limit_arrow_batch_bytes, map_column
from plumbline.llm.text import null_to_empty
from plumbline.operators.lookup import Lookup
from plumbline.runtime import checkpoint

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLES_PER_CHUNK = 1 << 15
_STRIPE_ROWS = 32
_MAX_AGREEING_BLOCKS = 3


@dataclass(frozen=True)
class TilingConfig:
    """Sizes that control how the work is partitioned. They do not affect the result."""

    tile_size: int = 1024
    zone_size: int = 16_384
    edges_per_task: int = EDGES_PER_TASK


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a signed long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words, joined by single
    spaces, is hashed with XXH64. A bit is set if it is set in more than half of the hashes. Shorter
    text forms a single shingle, and null or blank text yields 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_column(simhash, null_to_empty(text).cast("binary"), "long")


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected, with no special handling for 0.
    ``component_id`` is the minimum id in the connected component, and is null only if all ids are.
    """
    hashed_df = docs_df.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(checkpoint(hashed_df), radius, tiling)


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, with all its columns.

    Rows with the same id, including null, are kept if any of them is, and are deduplicated by text.
    """
    keep_flags_df = (
        find_near_duplicates(docs_df, shingle_words, radius, tiling)
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id <=> component_id) AS stays"),
            F.count("*").alias("n_rows"),
        )
    )
    duplicate_lookup = Lookup(
        keep_flags_df.where("NOT stays OR n_rows > 1").drop("n_rows"), ["doc_id"]
    )
    flagged_df = duplicate_lookup.attach(
        docs_df.select("doc_id", F.struct("*").alias("document")), "left"
    )
    unique_df = flagged_df.where("stays IS NULL").select("document.*")
    if duplicate_lookup.table.where("stays").isEmpty():
        return unique_df
    duplicate_ids_df = flagged_df.where("stays").select("document.*")
    return unique_df.union(duplicate_ids_df.dropDuplicates(["doc_id", "text"]))


def group_fingerprints(
    hashed_df: DataFrame, radius: int = 3, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= radius < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"The radius must be from 0 to {FINGERPRINT_BITS // 2 - 1}, not {radius}."
        )
    distinct_df = checkpoint(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")
        )
    )
    edges_df = find_near_duplicate_edges(
        distinct_df.select("fingerprint"), radius, tiling
    )
    labels_df = connected_components(edges_df, tiling.edges_per_task).toDF(
        "fingerprint", "label"
    )

    # Most documents have no duplicates, so exclude them from the remaining joins.
    duplicates_df = checkpoint(
        distinct_df.join(labels_df, "fingerprint", "left")
        .where("n_docs > 1 OR label IS NOT NULL")
        .select(
            "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
        )
    )
    min_ids_df = duplicates_df.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    components_df = (
        Lookup(min_ids_df, ["label"])
        .attach(duplicates_df)
        .select("fingerprint", "component_id")
    )
    joined_df = Lookup(components_df, ["fingerprint"]).attach(hashed_df, "left")
    return joined_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int, tiling: TilingConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same components as all pairs within ``radius``.

    Each tile pair emits only a spanning forest of its matches, which keeps its edge count linear
    for dense clusters.
    """
    limit_arrow_batch_bytes(distinct_df.sparkSession)
    pairs_df = candidate_tile_pairs(distinct_df, radius, tiling)
    return pairs_df.mapInArrow(partial(_compare_tiles, radius=radius), "a long, b long")


def candidate_tile_pairs(
    distinct_df: DataFrame, radius: int, tiling: TilingConfig
) -> DataFrame:
    """Return the ``left`` and ``right`` arrays of each tile pair that may contain a match.

    A *bucket* holds the fingerprints with the same zone and popcount. Large buckets are
    hash-partitioned into several tiles to spread their comparisons across tasks.
    """
    fingerprint_col = F.col("fingerprint")
    masks = F.lit(blocking_masks(distinct_df.count(), radius, tiling.zone_size)).cast(
        "array<long>"
    )
    zoned_df = distinct_df.select(
        fingerprint_col, F.explode(masks).alias("mask")
    ).select(
        fingerprint_col,
        F.xxhash64("mask", fingerprint_col.bitwiseAND(F.col("mask"))).alias("zone"),
        F.bit_count(fingerprint_col).alias("ones"),
    )
    n_tiles = F.ceil(F.count("*") / tiling.tile_size).alias("n_tiles")
    bucket_lookup = Lookup(
        zoned_df.groupBy("zone", "ones").agg(n_tiles), ["zone", "ones"]
    )
    tiles_df = checkpoint(
        bucket_lookup.attach(zoned_df)
        .groupBy(
            "zone",
            "ones",
            F.pmod(F.xxhash64(fingerprint_col), F.col("n_tiles")).alias("tile"),
        )
        .agg(F.collect_list(fingerprint_col).alias("members"))
    )

    # Join each tile only to buckets whose popcount is 0 to ``radius`` above its own.
    candidate_popcount = F.explode(F.sequence("ones", F.col("ones") + radius)).alias(
        "other_ones"
    )
    first_tile = F.when(F.col("other_ones") == F.col("ones"), F.col("tile")).otherwise(
        0
    )
    return (
        tiles_df.select(
            "zone", "ones", "tile", F.col("members").alias("left"), candidate_popcount
        )
        .join(
            bucket_lookup.table.toDF("zone", "other_ones", "n_tiles"),
            ["zone", "other_ones"],
        )
        .withColumn(
            "other_tile", F.explode(F.sequence(first_tile, F.col("n_tiles") - 1))
        )
        .join(
            tiles_df.toDF("zone", "other_ones", "other_tile", "right").hint("merge"),
            ["zone", "other_ones", "other_tile"],
        )
        .select("left", "right")
    )


def blocking_masks(n_fingerprints: int, radius: int, zone_size: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within ``radius`` match under at least one.

    If the bits are split into ``radius + k`` blocks, two such fingerprints match on at least k
    blocks (Manku, Jain and Das Sarma, 2007). Each mask uses only as many bits from its k blocks as
    are needed to reduce a zone to ``zone_size``. Falls back to a single zone if replicating rows
    across zones would outweigh the benefit of splitting them.
    """
    n_bits = max(math.ceil(n_fingerprints / zone_size) - 1, 0).bit_length()
    k_candidates = (
        k
        for k in range(1, _MAX_AGREEING_BLOCKS)
        if k * (FINGERPRINT_BITS // (radius + k)) >= n_bits
    )
    k = next(k_candidates, _MAX_AGREEING_BLOCKS)
    blocks = [range(start, FINGERPRINT_BITS, radius + k) for start in range(radius + k)]
    masks = {
        sum(1 << bit for bit in islice(chain(*selected_blocks), n_bits))
        for selected_blocks in combinations(blocks, k)
    }
    if len(masks) >= 1 << n_bits:
        return [0]
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash of one text. Using bytes keeps ``lower`` and ``split`` ASCII-only."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))

    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for _ in range(0, n_shingles, _SHINGLES_PER_CHUNK):
        chunk = np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            _match_spanning_forest(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            for left, right in zip(batch["left"], batch["right"])
        ]
        a, b = np.hstack([np.empty((2, 0), np.int64), *forests])
        yield pa.record_batch({"a": a, "b": b})


def _match_spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return a (2, n) array of edges from each matched fingerprint to its component's minimum."""
    # Use unsigned views because NumPy counts the bits of a signed integer's absolute value.
    rows = left.view(np.uint64)[:, None]
    columns = right.view(np.uint64)
    distances = np.empty((len(left), len(right)), np.uint8)
    for start in range(0, len(left), _STRIPE_ROWS):
        stripe = slice(start, start + _STRIPE_ROWS)
        np.bitwise_count(rows[stripe] ^ columns, out=distances[stripe])

    left_idx, right_idx = np.divmod(np.flatnonzero(distances <= radius), len(right))
    nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        min_component_labels(
            len(nodes), node_ids[left_idx], node_ids[len(left) + right_idx]
        )
    ]
    return np.stack([nodes, roots])[:, nodes != roots]
