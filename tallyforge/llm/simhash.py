"""Near-duplicate clustering with SimHash fingerprints and pigeonhole blocking.

However the bits are split into blocks, fingerprints within Hamming distance ``k`` differ in at most ``k`` blocks
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Combinations of blocks therefore serve as
blocking keys, and only fingerprints in the same bucket are compared. Oversized buckets are split recursively on the
bits that still vary, so no edge is lost and each task compares a bounded number of fingerprints at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import constant_array
from tallyforge.llm.components import (
    EDGE_SCHEMA,
    to_star_edges,
    connected_components,
    estimate_task_count,
)
from tallyforge.llm.scanning import concat_ranges, chunk_by_size
from tallyforge.operators.joins import salted_join
from tallyforge.sources.tables import spread, union_all
from tallyforge.workspace import materialize_as_parquet

BITS = 64
SHINGLE_SEED = 42
BLOCKS_PER_KEY = 3
COMPARISONS_PER_STEP = 1 << 20
SHINGLES_PER_BATCH = 1 << 15


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits in a long) and ``component_id`` for each row.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. ``max_bucket_size`` affects only the query plan, not the result.

    Null and blank texts have fingerprint 0 and are matched like any other. Texts are never truncated. Duplicate rows
    produce duplicate results, and rows that share an id belong to the same component. Rows with a null id are
    dropped. Extra columns are ignored regardless of name. Empty input produces an empty result.
    """
    if not 0 <= max_distance <= 12:
        raise ValueError(
            "Blocks tell fingerprints apart only for a max_distance from 0 to 12"
        )
    fingerprints = materialize_as_parquet(compute_fingerprints(docs, shingle_words))
    num_tasks = estimate_task_count(fingerprints, copies=len(_key_masks(max_distance)))
    nodes = materialize_as_parquet(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .coalesce(num_tasks)
    )
    edges = _near_duplicate_edges(
        nodes, max_distance, max(max_bucket_size, 2**max_distance), num_tasks
    )
    roots = connected_components(
        edges.unionByName(_shared_id_edges(fingerprints, nodes).coalesce(num_tasks))
    )
    component_id = F.coalesce("root", "node").alias("component_id")
    components = nodes.join(roots, "node", "left").select("fingerprint", component_id)
    clustered = salted_join(
        fingerprints, components, ["fingerprint"], spread_by=["doc_id"], how="inner"
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and its SimHash ``fingerprint``: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words`` is one shingle.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).dropna(subset="doc_id")
    return spread(texts).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _shared_id_edges(fingerprints: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges between different fingerprints that share a ``doc_id``."""
    shared_ids = (
        fingerprints.groupBy("doc_id")
        .agg(F.collect_set("fingerprint").alias("all"))
        .filter(F.size("all") > 1)
    )
    endpoints = shared_ids.select(
        F.col("doc_id").alias("root"), F.explode("all").alias("fingerprint")
    )
    return endpoints.join(nodes, "fingerprint").select("node", "root")


def _near_duplicate_edges(
    nodes: DataFrame, max_distance: int, max_bucket_size: int, num_tasks: int
) -> DataFrame:
    """Return edges connecting all near-duplicate fingerprints, with fewer edges per bucket than members."""
    masked = nodes.withColumn(
        "mask", F.explode(constant_array(_key_masks(max_distance), "long"))
    )
    candidates = []
    while True:
        keyed = masked.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        buckets = keyed.groupBy("key", "mask").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        # Materialize first so that adaptive query execution can split skewed partitions in the join.
        buckets = materialize_as_parquet(
            buckets.filter(F.col("size") > 1).coalesce(num_tasks)
        )
        oversized = buckets.filter(F.col("size") > max_bucket_size)
        candidates.append(
            keyed.join(
                buckets.filter(F.col("size") <= max_bucket_size),
                ["key", "mask"],
                "left_semi",
            )
            .groupBy("key", "mask")
            .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
            .select("members")
            .coalesce(num_tasks)
        )
        if oversized.isEmpty():
            return union_all(candidates).mapInArrow(
                partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
            )
        refined = oversized.select(
            "key",
            "mask",
            _refine_masks(F.col("varying"), max_distance + 1).alias("finer"),
        )
        masked = keyed.join(refined, ["key", "mask"]).select(
            "fingerprint", "node", F.explode("finer").alias("mask")
        )
        masked = materialize_as_parquet(masked.distinct().coalesce(num_tasks))


def _key_masks(max_distance: int) -> list[int]:
    """Return a bitmask per combination of ``BLOCKS_PER_KEY`` blocks, such that near duplicates match on at least one."""
    num_blocks = max_distance + BLOCKS_PER_KEY
    block_masks = [
        (1 << (i + 1) * BITS // num_blocks) - (1 << i * BITS // num_blocks)
        for i in range(num_blocks)
    ]
    masks = [
        sum(combination) for combination in combinations(block_masks, BLOCKS_PER_KEY)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Assign the varying bits to blocks round-robin and return one mask per block, including all constant bits."""
    single_bits = (
        (np.uint64(1) << np.arange(BITS, dtype=np.uint64)).view(np.int64).tolist()
    )
    bits = F.filter(
        constant_array(single_bits, "long"),
        lambda bit: bit.bitwiseAND(varying_bits) != 0,
    )

    def build_mask(block: int) -> Column:
        block_bits = F.filter(bits, lambda _, i: i % num_blocks == block)
        return F.aggregate(
            block_bits, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_blocks)))


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and yield a spanning forest of those within ``max_distance``."""
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        fingerprints, nodes = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        indices = np.arange(len(nodes))
        n_pairs = np.repeat(np.cumsum(bucket_sizes), bucket_sizes) - indices - 1
        for chunk in chunk_by_size(n_pairs, COMPARISONS_PER_STEP):
            left = np.repeat(indices[chunk], n_pairs[chunk])
            right = concat_ranges(indices[chunk] + 1, n_pairs[chunk])
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            yield to_star_edges(nodes[left[is_match]], nodes[right[is_match]])
