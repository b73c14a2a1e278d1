"""Group near-duplicate documents with b-bit MinHash (Li and König, 2010), verified by exact Jaccard similarity."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.arrays import (
    changes,
    hash_ngrams,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from pricewright.llm.batches import (
    Columns,
    to_list_array,
    matrix_to_list_array,
    apply_text_udf,
    with_struct_fields,
)
from pricewright.llm.buckets import find_candidate_buckets, split_oversized_buckets
from pricewright.llm.components import (
    connected_components,
    find_components_in_groups,
    with_roots,
)
from pricewright.llm.tokens import Words
from pricewright.runtime.layout import repartition_if_small, unique_column_name
from pricewright.runtime.storage import materialize, materialize_steps

_SKETCH_SCHEMA = "n_shingles long, digest struct<high: long, low: long>, bands array<long>, signature binary"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH candidate generation settings for near-duplicate detection.

    Each document is represented by its set of ``shingle_words``-word shingles, with ASCII letters lowercased; a
    shorter text is a single shingle. Documents match if their Jaccard similarity is at least ``min_percent`` percent.

    A pair is compared if it shares ``sure_bands`` bands, or any band whose bucket fits in a tile. With the defaults,
    a pair exactly at the threshold has less than a 1 in 100,000 chance of being missed by banding or falling outside
    the estimate's ``margin`` (in standard deviations). The two tile sizes control memory use per task.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 64
    band_rows: int = 6
    sure_bands: int = 4
    kept_bits: int = 2
    margin: float = 5.0
    signature_tile_bytes: int = 1 << 16
    text_tile_bytes: int = 1 << 19

    @property
    def n_hashes(self) -> int:
        """Number of hashes needed for the bands, rounded up so each bit plane fills whole 64-bit words."""
        return 64 * math.ceil(self.n_bands * self.band_rows / 64)

    @property
    def signatures_per_tile(self) -> int:
        return 8 * self.signature_tile_bytes // (self.n_hashes * self.kept_bits)

    def hashed_sets(self, texts: pa.Array) -> Columns:
        """Return each text's hashed ``shingles``, with the high 64 bits of their digest as ``member``."""
        shingles, offsets = self._distinct_shingles(texts)
        member = sum_segments(shingles, offsets).view(np.int64)
        return {
            "member": member,
            "shingles": to_list_array(offsets, shingles.view(np.int64)),
        }

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute each text's distinct shingle count, 128-bit set digest, LSH band keys and b-bit signature."""
        shingles, offsets = self._distinct_shingles(texts)
        counts = np.diff(offsets)
        digests = [
            sum_segments(values, offsets).view(np.int64)
            for values in (shingles, mix64(shingles))
        ]

        minhashes = np.zeros((len(texts), self.n_hashes), np.uint64)
        minhashes[counts > 0] = self._minima(
            shingles.astype(np.uint32), offsets[:-1][counts > 0]
        )
        minhashes = mix64(minhashes << 16 | np.arange(self.n_hashes, dtype=np.uint64))
        bands = (
            minhashes[:, : self.n_bands * self.band_rows]
            .reshape(len(texts), self.n_bands, -1)
            .sum(axis=2)
        )
        bit_planes = np.hstack(
            [
                np.packbits(minhashes >> bit & 1 != 0, axis=1)
                for bit in range(self.kept_bits)
            ]
        )
        return {
            "n_shingles": counts,
            "digest": pa.StructArray.from_arrays(digests, ["high", "low"]),
            "bands": matrix_to_list_array(bands.view(np.int64)),
            "signature": [row.tobytes() for row in bit_planes],
        }

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for random collisions in the low bits."""
        bit_diffs = left ^ right
        mismatches = np.bitwise_or.reduce(np.split(bit_diffs, self.kept_bits, axis=1))
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=1) / self.n_hashes
        collision_prob = 0.5**self.kept_bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def by_signatures(self, signatures: pa.Array, block_ids: np.ndarray) -> Callable:
        """Return a matcher accepting pairs whose estimated similarity is at least the threshold minus the margin."""
        packed = np.frombuffer(b"".join(signatures.to_pylist()), np.uint64).reshape(
            len(block_ids), -1
        )
        threshold = self.min_percent / 100
        collision_prob = 0.5**self.kept_bits
        match_rate = collision_prob + (1 - collision_prob) * threshold
        cutoff = threshold - self.margin * math.sqrt(
            match_rate * (1 - match_rate) / self.n_hashes
        ) / (1 - collision_prob)
        return lambda left, right: self.estimate(packed[left], packed[right]) >= cutoff

    def by_full_sets(self, texts: pa.Array, block_ids: np.ndarray) -> Callable:
        """Return a matcher that checks exact Jaccard similarity. Shingles are encoded from word ids, not hashed."""
        words = Words.split(texts, fold_ascii=True)
        padded, starts, counts = self._padded(words, words.symbols + 1)
        text_indices = sizes_to_segment_ids(counts)
        shingles, symbol_bits = (
            block_ids[text_indices],
            int(padded.max(initial=0)).bit_length(),
        )
        for position in range(self.shingle_words):
            shingles = shingles << symbol_bits | padded[starts + position]
            if position == self.shingle_words - 1 or shingles.max(initial=0) >> (
                63 - symbol_bits
            ):
                shingles = np.unique(shingles, return_inverse=True)[1]
        entries = np.sort(text_indices << 32 | shingles)
        entries = entries[changes(entries)]
        shingles, sizes = entries & 0xFFFFFFFF, np.bincount(
            entries >> 32, minlength=len(texts)
        )
        offsets = sizes_to_offsets(sizes)
        in_left = np.zeros(len(entries), bool)

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pivots = left[changes(left)]
            left_shingles = shingles[concat_ranges(offsets[pivots], sizes[pivots])]
            in_left[left_shingles] = True
            overlap = sum_segments(
                in_left[shingles[concat_ranges(offsets[right], sizes[right])]],
                sizes_to_offsets(sizes[right]),
            )
            in_left[left_shingles] = False
            return (overlap > 0) & (
                100 * overlap
                >= self.min_percent * (sizes[left] + sizes[right] - overlap)
            )

        return meets_threshold

    def _distinct_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as one flat array, with per-text offsets."""
        words = Words.split(texts, fold_ascii=True)
        padded, starts, counts = self._padded(words, words.hashes)
        shingles = hash_ngrams(padded, self.shingle_words)[starts]
        offsets = sizes_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = changes(shingles, sizes_to_segment_ids(counts))
        return shingles[is_first_occurrence], sizes_to_offsets(
            sum_segments(is_first_occurrence, offsets)
        )

    def _padded(
        self, words: Words, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``values`` zero-padded after each text, the shingle start indices and the shingle count per text."""
        pad_width = self.shingle_words - 1
        counts = np.where(words.counts > 0, np.maximum(words.counts - pad_width, 1), 0)
        starts = concat_ranges(sizes_to_offsets(words.counts + pad_width)[:-1], counts)
        return (
            np.insert(values, np.repeat(words.bounds[1:], pad_width), 0),
            starts,
            counts,
        )

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        multipliers = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        permuted = np.empty_like(shingles)
        return np.column_stack(
            [
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Identical shingle sets are deduplicated first. The rest form candidate groups based on LSH buckets and estimated
    similarity, and only the texts in those groups are shuffled and compared. Texts that share a template but have
    too many unique shingles to match are pruned by a count filter. Cost is quadratic in group size only when the
    members are candidates with almost no unique shingles that still do not match.

    Null or blank texts never match, and long texts are not truncated. Rows with the same id, including duplicate
    rows, are treated as one document that can match through any of its texts. Rows with a null id are excluded from
    matching and kept with a null component.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"),
        F.col("text").cast("binary").alias("payload"),
    )
    components = materialize_steps(
        docs.sparkSession, "groups", lambda: _assign_component_roots(texts, config)
    )
    is_root = F.col("node").eqNullSafe(F.col("root"))
    return components.select("node", "n_shingles", "root", is_root).toDF(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups`` with all their columns, deduplicated by id and text.

    Only rows with a duplicate id are compared by text, which avoids sorting the whole corpus by text.
    """
    id_col = unique_column_name(docs, "listed_id")
    is_kept = F.col("kept")
    is_duplicate_id = F.col("count") > 1
    id_counts = (
        find_near_duplicate_groups(docs, config)
        .groupBy(F.col("doc_id").alias(id_col), "kept")
        .count()
    )
    flagged_ids = materialize(id_counts.filter(~is_kept | is_duplicate_id), "ids")
    duplicate_ids = materialize(flagged_ids.filter(is_kept), "ids")
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col))
    unique_docs = docs.join(flagged_ids, join_condition, "left_anti")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(duplicate_ids, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_component_roots(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    sketched = with_struct_fields(
        repartition_if_small(texts),
        apply_text_udf(config.sketch, _SKETCH_SCHEMA, F.col("payload")),
    )
    sketches = materialize(sketched.drop("payload"), "sketches")
    valid_sketches = sketches.filter(
        F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    )
    sketch_aggs = (F.first(name).alias(name) for name in ("bands", "signature"))
    distinct_sketches = materialize(
        valid_sketches.groupBy("digest").agg(F.min("node").alias("node"), *sketch_aggs),
        "sketches",
    )
    canonical_ids = distinct_sketches.select("digest", F.col("node").alias("root"))
    duplicate_edges = (
        valid_sketches.join(canonical_ids.hint("merge"), "digest")
        .filter("node > root")
        .select("node", "root")
    )

    buckets = _bucket_signatures(distinct_sketches, texts, config)
    candidates = find_components_in_groups(
        buckets, config.by_signatures, config.signature_tile_bytes
    )
    groups = candidates.union(
        candidates.select("root", "root").distinct()
    ).withColumnRenamed("root", "group")
    # The candidate set grows with the corpus, so use a sort-merge join instead of broadcasting it.
    members = texts.join(groups.hint("merge"), "node").distinct()
    verified_edges = find_components_in_groups(
        members, config.by_full_sets, config.text_tile_bytes
    )
    return with_roots(
        sketches.select("node", "n_shingles"),
        connected_components(verified_edges.union(duplicate_edges)),
    )


def _bucket_signatures(
    sketches: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the signatures in each LSH bucket with multiple members, deduplicating buckets with identical members.

    A common passage creates a few oversized buckets of otherwise dissimilar texts. A text in fewer than
    ``sure_bands`` oversized buckets is dropped from them, because any text sharing that many bands with it also
    shares a small bucket. The remaining texts in oversized buckets are pruned using an exact bound.
    """
    sketches = sketches.withColumn("member", F.col("digest.high"))
    bands = sketches.select("member", F.explode("bands").alias("group"))
    is_oversized = F.col("n_members") > config.signatures_per_tile
    entries = materialize(
        bands.join(find_candidate_buckets(bands).hint("merge"), "group")
        .withColumn(
            "n_crowded",
            F.sum(F.when(is_oversized, F.col("n_keys"))).over(
                Window.partitionBy("member")
            ),
        )
        .filter(~is_oversized | (F.col("n_crowded") >= config.sure_bands))
        .select("member", "group", "n_members"),
        "buckets",
    )
    small, oversized = (
        entries.filter(condition).select("member", "group")
        for condition in (~is_oversized, is_oversized)
    )
    if not oversized.isEmpty():
        nodes = materialize(
            sketches.join(oversized.select("member").distinct(), "member").select(
                "node"
            ),
            "crowd",
        )
        hashed = apply_text_udf(
            config.hashed_sets, "member long, shingles array<long>", F.col("payload")
        )
        shingle_sets = with_struct_fields(
            texts.join(nodes, "node", "left_semi"), hashed
        ).select("member", "shingles")
        shingle_sets = materialize(shingle_sets.dropDuplicates(["member"]), "sets")
        oversized = split_oversized_buckets(
            oversized, shingle_sets, config.min_percent, config.signatures_per_tile
        )
    signatures = sketches.select("member", "node", F.col("signature").alias("payload"))
    return (
        small.union(oversized)
        .join(signatures.hint("merge"), "member")
        .select("group", "node", "payload")
    )
