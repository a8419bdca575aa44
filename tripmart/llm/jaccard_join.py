"""Cluster documents by the Jaccard similarity of their word shingles, with Bayesian pruning.

1. Compute a MinHash signature for every text, keeping one byte per value. Texts with the same
   shingle set are reduced to one representative.
2. Generate candidate pairs from texts that match on a whole LSH band. Each pair is assigned to its
   first matching band, so it is evaluated only once.
3. Compare each pair's signature values incrementally. Prune the pair as soon as the posterior
   probability of reaching the threshold is below the tolerance (Satuluri and Parthasarathy, 2012).
4. Fetch only the texts in the remaining candidate pairs, and verify those pairs on their full
   shingle sets.

Candidates already resolved by the triangle inequality (see ``cliques``) skip steps 3 and 4.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    from_matrix,
    counts_to_offsets,
    concat_ranges,
    slice_text_batches,
    to_matrix,
)
from tripmart.llm.cliques import resolve_cliques, with_cliques
from tripmart.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_clusters,
    summarise_links,
    select_representatives,
)
from tripmart.llm.tables import (
    prepare_texts,
    filter_kept_documents,
    deduplicate_by_key,
    materialise,
    materialise_for_join,
)
from tripmart.llm.tiles import map_tiles, compute_intersection_sizes, iter_tile_pairs
from tripmart.llm.words import RollingHash, mix64, split_words

# Each block of a bucket holds about this many shingles, and at most about 512 texts.
_BLOCK_SHINGLES = 2**19
_MIN_WEIGHT = _BLOCK_SHINGLES // 512
_BANDS_PER_STEP = 4
# A band is packed into 64 bits: its MinHash values in the low bytes, and its index in the top byte.
_BAND_SHIFT = 56


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold and recall settings for MinHash LSH.

    With the defaults, banding and pruning together miss a pair exactly at the threshold less than
    once in 100,000 times. The false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 <= self.tolerance < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "Threshold and tolerance are shares, and a shingle needs a word."
            )
        if not (1 <= self.bands <= 127 and 1 <= self.band_size <= 7):
            raise ValueError("A signature has 1 to 127 bands of 1 to 7 values.")

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum matches among ``num_compared`` values for a pair to avoid pruning.

        Under a uniform prior, the posterior probability that the match rate is at least ``p`` after
        ``m`` matches in ``n`` comparisons equals the probability of at most ``m`` successes in
        ``n + 1`` trials with success rate ``p``.
        """
        # Only one byte is compared, so different values collide with probability 1/256.
        rate = self.threshold + (1 - self.threshold) / 256
        trials = num_compared + 1
        posteriors = accumulate(
            math.comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
            for m in range(num_compared)
        )
        return sum(posterior < self.tolerance for posterior in posteriors)

    @cached_property
    def steps(self) -> list[tuple[slice, int]]:
        """The band slice and minimum cumulative match count for each pruning step."""
        bounds = [*range(0, self.bands, _BANDS_PER_STEP), self.bands]
        return [
            (slice(start, stop), self.least_matches(stop * self.band_size))
            for start, stop in pairwise(bounds)
        ]


def cluster_by_jaccard(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster documents by linking pairs whose Jaccard similarity is at least the threshold.

    Returns one row per document: ``doc_id``, the number of other documents it links with
    (``n_links``), the smallest id in its connected component (``class_id``), and whether that is
    its own id (``kept``).

    Words are split on ASCII whitespace and are not normalised; shingles are compared by 64-bit
    hashes. A text shorter than a shingle is treated as a single shingle, so it links only with
    texts of the same words, and null and blank texts link with each other. Long texts are not
    truncated. Empty input returns no rows. Null and duplicate ids are handled by
    ``deduplicate_by_key``.

    Exact duplicates add no comparisons, and a large group of close variants of one text needs one
    comparison per document. Less similar groups are compared pairwise to count their links, in
    tiles distributed across the executors.
    """
    texts = prepare_texts(docs).toDF("id", "text")
    hashed_docs = materialise(
        texts.mapInArrow(
            lambda batches: (
                _compute_signatures(rows, settings)
                for rows in slice_text_batches(batches)
            ),
            "id long, content binary, weight long, signature array<long>",
        )
    )
    representatives = materialise(select_representatives(hashed_docs))
    members = representatives.select(
        F.explode("signature").alias("bucket"), "id", "weight"
    )
    clique_links, tiles = resolve_cliques(
        members,
        _BLOCK_SHINGLES,
        lambda ids: texts.join(ids, "id", "left_semi").join(
            representatives.select("id", "copies"), "id"
        ),
        lambda anchors, rows: _compute_distances(anchors, rows, settings.shingle_words),
        radius=1 - settings.threshold,
    )
    signatures = with_cliques(
        representatives.select("id", "copies", "signature"), clique_links
    )
    candidates = materialise(
        map_tiles(
            tiles.join(signatures, "id"),
            lambda rows, offsets: [_filter_candidate_rows(rows, offsets, settings)],
            "bucket long, tile long, side byte, id long",
        )
    )
    candidate_ids = materialise_for_join(candidates.select("id").distinct())
    candidate_docs = texts.join(candidate_ids, "id", "left_semi").join(signatures, "id")
    link_summaries = map_tiles(
        candidates.join(candidate_docs, "id"),
        lambda rows, offsets: _verify_candidates(rows, offsets, settings),
        LINK_SUMMARY_SCHEMA,
    )
    return assign_clusters(
        hashed_docs, representatives, link_summaries.union(clique_links)
    ).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the lowest-id document in each :func:`cluster_by_jaccard` cluster, with all columns."""
    docs = deduplicate_by_key(docs)
    return filter_kept_documents(docs, cluster_by_jaccard(docs, settings))


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 1)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    widths = np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    hashes = mix64(RollingHash(words.hashes()).of(starts, widths))
    sorted_hashes = map(
        np.sort, np.split(hashes, counts_to_offsets(shingle_counts)[1:-1])
    )
    return [row[np.append(True, row[1:] != row[:-1])] for row in sorted_hashes]


def _iter_shingle_sets(
    rows: pa.RecordBatch, shingle_words: int
) -> Iterator[np.ndarray]:
    for batch in slice_text_batches([rows]):
        yield from _compute_shingle_sets(batch["text"], shingle_words)


def _compute_distances(
    anchors: pa.RecordBatch, rows: pa.RecordBatch, shingle_words: int
) -> np.ndarray:
    """Return each text's Jaccard distance from the set of shingles in a majority of the anchors."""
    anchor_shingles, doc_freqs = np.unique(
        np.concatenate(list(_iter_shingle_sets(anchors, shingle_words))),
        return_counts=True,
    )
    centre = anchor_shingles[2 * doc_freqs > len(anchors)]
    sizes, intersection_sizes = np.transpose(
        [
            (len(shingles), len(np.intersect1d(shingles, centre, assume_unique=True)))
            for shingles in _iter_shingle_sets(rows, shingle_words)
        ]
    )
    return 1 - intersection_sizes / (sizes + len(centre) - intersection_sizes)


def _compute_signatures(
    rows: pa.RecordBatch, settings: JaccardSettings
) -> pa.RecordBatch:
    shingle_sets = _compute_shingle_sets(rows["text"], settings.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    starts = counts_to_offsets(sizes)[:-1]
    # Shingle hashes are already random, so multiplying by an odd number is a sufficient permutation.
    seeds = np.arange(1, settings.bands * settings.band_size + 1, dtype=np.uint64)
    permuted = np.empty_like(shingles)
    minhashes = [
        np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
        for multiplier in mix64(seeds).astype(np.uint32) | np.uint32(1)
    ]
    minhash_bytes = mix64(np.array(minhashes, np.uint64).T).astype(np.uint8)
    bands = np.zeros((len(shingle_sets), settings.bands, 8), np.uint8)
    bands[:, :, : settings.band_size] = minhash_bytes.reshape(
        len(shingle_sets), settings.bands, -1
    )
    signatures = bands.view("<i8")[:, :, 0] | (np.arange(settings.bands) << _BAND_SHIFT)
    return pa.record_batch(
        {
            "id": rows["id"],
            "content": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "weight": np.maximum(sizes, _MIN_WEIGHT),
            "signature": from_matrix(signatures),
        }
    )


def _find_candidate_pairs(
    rows: pa.RecordBatch, offsets: np.ndarray, settings: JaccardSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-clique pairs assigned to their tile's band that pass pruning, in left-row order."""
    bands = np.ascontiguousarray(to_matrix(rows["signature"]).T)
    tile_band = rows["bucket"].to_numpy() >> _BAND_SHIFT
    cliques = rows["clique"].to_numpy()
    candidate_pairs = [np.zeros((2, 0), np.int64)]
    for left, right in iter_tile_pairs(rows["side"].to_numpy(), offsets):
        pair_indices = _deduplicate_band_pairs(bands, tile_band, left, right)
        pair_indices = pair_indices[
            cliques[left[pair_indices]] != cliques[right[pair_indices]]
        ]
        candidate_pairs.append(
            _prune_pairs(bands, left[pair_indices], right[pair_indices], settings)
        )
    left, right = np.concatenate(candidate_pairs, axis=1)
    return left, right


def _deduplicate_band_pairs(
    bands: np.ndarray, tile_band: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the indices of pairs that do not match on any band before their tile's band."""
    pair_indices = np.arange(len(left))
    for band_index, band in enumerate(bands[: tile_band.max()]):
        # Mask rows whose tile's band has been reached. Bands are non-negative, so -1 never matches.
        masked_band = np.where(band_index < tile_band, band, -1)
        pair_indices = pair_indices[
            masked_band[left[pair_indices]] != band[right[pair_indices]]
        ]
    return pair_indices


def _prune_pairs(
    bands: np.ndarray, left: np.ndarray, right: np.ndarray, settings: JaccardSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, dropping pairs below each step's minimum match count."""
    mismatches = np.zeros(len(left), np.int16)
    for band_slice, min_matches in settings.steps:
        for band in bands[band_slice]:
            is_mismatch = (band[left] ^ band[right]).view(np.uint8) != 0
            mismatches += np.bitwise_count(is_mismatch.view(np.uint64))
        is_candidate = band_slice.stop * settings.band_size - mismatches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        mismatches = mismatches[is_candidate]
    return left, right


def _filter_candidate_rows(
    rows: pa.RecordBatch, offsets: np.ndarray, settings: JaccardSettings
) -> pa.RecordBatch:
    left, right = _find_candidate_pairs(rows, offsets, settings)
    is_candidate = np.zeros(len(rows), bool)
    is_candidate[left] = is_candidate[right] = True
    return rows.select(["bucket", "tile", "side", "id"]).filter(is_candidate)


def _verify_candidates(
    rows: pa.RecordBatch, offsets: np.ndarray, settings: JaccardSettings
) -> Iterator[pa.RecordBatch]:
    # Recomputing the candidate pairs is cheaper than shuffling them from the previous stage.
    left, right = _find_candidate_pairs(rows, offsets, settings)
    shingle_sets = _iter_shingle_sets(rows, settings.shingle_words)
    is_link = np.zeros(len(left), bool)
    for (start, stop), pair_bounds in zip(
        pairwise(offsets), pairwise(np.searchsorted(left, offsets))
    ):
        tile_sets = [next(shingle_sets) for _ in range(start, stop)]
        sizes = np.array([len(shingles) for shingles in tile_sets])
        tile_left = left[slice(*pair_bounds)] - start
        tile_right = right[slice(*pair_bounds)] - start
        intersection_sizes = compute_intersection_sizes(
            np.concatenate(tile_sets), counts_to_offsets(sizes)
        )[tile_left, tile_right]
        is_link[slice(*pair_bounds)] = (
            intersection_sizes
            / (sizes[tile_left] + sizes[tile_right] - intersection_sizes)
            >= settings.threshold
        )
    yield summarise_links(rows, left[is_link], right[is_link])
