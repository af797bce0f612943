"""TF-IDF shingle vectors, consistent weighted sampling and weighted Jaccard similarity."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from knotwork.llm.batches import lengths_to_offsets
from knotwork.llm.corpus_counts import Features, gram_hashes, mix64

# A vector stores only shingles shared with other texts. `private` is the total weight of the rest.
VECTOR_FIELDS = {
    "total": pa.float64(),
    "private": pa.float64(),
    "n_shared": pa.int64(),
    "shingles": pa.binary(),
    "weights": pa.binary(),
    "buckets": pa.list_(pa.int64()),
}

# Number of elements per batch of random draws, sized to fit in the CPU cache.
_ELEMENT_BATCH_SIZE = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity.
        shingle_words: Number of words per shingle. A shorter text is a single shingle.
        bands: Number of LSH bands. Each band assigns a text to one bucket.
        band_size: Number of samples per band. With the defaults, two texts at the threshold
            share a bucket with a probability of 0.99995.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5

    def reached(self, intersection, union):
        """Check whether `intersection` / `union` meets the threshold, allowing for rounding error.

        The weights can be numbers or columns.
        """
        return intersection >= (self.threshold - 1e-9) * union

    def shingles(self, words: np.ndarray) -> Features:
        """Return a text's distinct shingles and their term frequencies."""
        size = max(min(self.shingle_words, len(words)), 1)
        return Features(*np.unique(gram_hashes(words, size), return_counts=True))

    def vector(
        self, shingles: Features, doc_freqs: np.ndarray, n_texts: int
    ) -> dict | None:
        """Return a text's `VECTOR_FIELDS`, or None if its shared weight is too low for a match."""
        weights = (
            shingles.values * inverse_document_frequency(doc_freqs, n_texts)
        ).astype(np.float32)
        is_shared = doc_freqs > 1
        total = weights.sum(dtype=float)
        private = weights[~is_shared].sum(dtype=float)
        if not is_shared.any() or not self.reached(total - private, total):
            return None
        keys = shingles.keys[is_shared]
        weights = weights[is_shared]
        # Shingles unique to this text never match, so one key can carry their combined weight.
        private_key = shingles.keys[~is_shared][:1]
        samples = consistent_samples(
            np.append(keys, private_key),
            np.append(weights, np.full(len(private_key), private, np.float32)),
            self.bands * self.band_size,
        )
        return {
            "total": total,
            "private": private,
            "n_shared": len(keys),
            "shingles": keys.tobytes(),
            "weights": weights.tobytes(),
            "buckets": samples.reshape(self.bands, -1).sum(axis=1).view(np.int64),
        }

    def links(self, vectors: Sequence[dict]) -> Iterator[tuple[int, int]]:
        """Yield index pairs that form a spanning forest over similar `vectors`.

        Each vector flagged as a `probe` is compared with all vectors outside its current component.
        `label` gives the initial components.
        """
        keys = np.concatenate(
            [np.frombuffer(vec["shingles"], np.uint64) for vec in vectors]
        )
        weights = np.concatenate(
            [np.frombuffer(vec["weights"], np.float32) for vec in vectors]
        )
        offsets = lengths_to_offsets([vec["n_shared"] for vec in vectors])
        totals = np.array([vec["total"] for vec in vectors])
        _, key_indices = np.unique(keys, return_inverse=True)
        first_index_by_label = {}
        labels = np.array(
            [
                first_index_by_label.setdefault(vec["label"], index)
                for index, vec in enumerate(vectors)
            ]
        )
        dense = np.zeros(len(keys), np.float32)
        for probe in (index for index, vec in enumerate(vectors) if vec["probe"]):
            if (labels == labels[probe]).all():
                return
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            dense[key_indices[probe_slice]] = weights[probe_slice]
            intersection = np.add.reduceat(
                np.minimum(dense[key_indices], weights), offsets[:-1], dtype=float
            )
            dense[key_indices[probe_slice]] = 0
            is_similar = self.reached(
                intersection, totals + totals[probe] - intersection
            )
            for other in np.flatnonzero(is_similar & (labels != labels[probe])):
                if labels[other] != labels[probe]:
                    labels[labels == labels[other]] = labels[probe]
                    yield probe, other

    def holds(self, a: dict, b: dict) -> bool:
        """Check whether two vectors are near duplicates."""
        keys = (np.frombuffer(vec["shingles"], np.uint64) for vec in (a, b))
        _, indices_a, indices_b = np.intersect1d(
            *keys, assume_unique=True, return_indices=True
        )
        weights_a, weights_b = (
            np.frombuffer(vec["weights"], np.float32) for vec in (a, b)
        )
        intersection = np.minimum(weights_a[indices_a], weights_b[indices_b]).sum(
            dtype=float
        )
        return bool(self.reached(intersection, a["total"] + b["total"] - intersection))


def inverse_document_frequency(doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
    """Compute the damped IDF of shingles that occur in `doc_freqs` of `n_texts` distinct texts.

    The standard IDF is damped by a second logarithm. Near duplicates inflate the document frequency
    of their own shingles, so without damping, their similarity would drop as copies are added.
    """
    return 1 + np.log1p(np.log(n_texts / doc_freqs))


def consistent_samples(
    keys: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw `n_samples` hashes whose collision probability is the weighted Jaccard similarity.

    Implements improved consistent weighted sampling (Ioffe, 2010). Random draws are derived by
    hashing the key and the sample index, so no lookup table is stored.
    """
    seeds = mix64(np.arange(1, n_samples + 1, dtype=np.uint64))
    sample_indices = np.arange(n_samples)
    min_log_hash = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(keys), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        bits = mix64(keys[batch, None] ^ seeds)
        extra_bits = mix64(bits)
        step = -np.log(_uniform(bits, 0) * _uniform(bits, 1))
        scale = -np.log(_uniform(extra_bits, 0) * _uniform(extra_bits, 1))
        phase = _uniform(bits, 2)
        level = np.floor(np.log(weights[batch, None]) / step + phase)
        log_hash = np.log(scale) - step * (level - phase + 1)
        argmin = log_hash.argmin(axis=0), sample_indices
        is_new_min = log_hash[argmin] < min_log_hash
        min_log_hash[is_new_min] = log_hash[argmin][is_new_min]
        samples[is_new_min] = mix64(
            extra_bits[argmin] + level[argmin].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return samples


def _uniform(bits: np.ndarray, field: int) -> np.ndarray:
    """Map one of three 21-bit fields to a uniform value in the open interval (0, 1)."""
    return (
        (bits >> 21 * field & 2**21 - 1).astype(np.int32).astype(np.float32) + 0.5
    ) / 2**21
