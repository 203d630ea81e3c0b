"""TF-IDF vectors of word shingles and their weighted MinHash signatures."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartilha.llm.batches import limit_arrow_batch_size, sizes_to_offsets

# Number of hash buckets for document frequencies. Collisions inflate a shingle's relative
# document frequency by about (shingles per document / buckets), regardless of corpus size.
_FREQUENCY_BUCKETS = 2**18
_SAMPLING_BLOCK = 512
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# ORed with 23 random mantissa bits, this gives a float32 strictly between 1 and 2.
_ODD_FLOAT_FROM_ONE = np.uint32(0x3F800001)
_WORD_BYTES_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def shingle_counts(text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of a text's shingles and their counts.

    Case and ASCII punctuation are ignored. A text shorter than ``width`` words forms one shingle.
    """
    words = text.lower().encode().translate(_WORD_BYTES_ONLY).split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes
    for offset in range(1, min(width, len(words))):
        shingles = shingles[:-1] * _GOLDEN_RATIO_64 + word_hashes[offset:]
    return np.unique(_splitmix64(shingles), return_counts=True)


def _bucket_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & _FREQUENCY_BUCKETS - 1


@dataclass(frozen=True)
class TfIdf:
    """The inverse document frequencies of a corpus, stored in a fixed-size hash table."""

    width: int
    inverse_frequencies: np.ndarray

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's shingle hashes and their weights, ``(1 + ln tf) * idf``."""
        shingles, counts = shingle_counts(text, self.width)
        return (
            shingles,
            (1 + np.log(counts)) * self.inverse_frequencies[_bucket_indices(shingles)],
        )


def fit_tf_idf(texts: DataFrame, width: int, smoothing: float) -> TfIdf:
    """Fit shingle IDF weights on the ``text`` column: ``idf = 1 + ln((1 + s) / (df / N + s))``.

    Without the smoothing term ``s``, the text shared by a large cluster of near duplicates would
    be downweighted so much that its members would no longer score as similar.
    """
    batches = limit_arrow_batch_size(texts.select("text"))
    partial_counts = batches.mapInArrow(
        partial(_count_document_frequencies, width), "slot int, n long"
    )
    bucket_totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(_FREQUENCY_BUCKETS + 1)
    counts[bucket_totals["slot"].to_numpy()] = bucket_totals["n"].to_numpy()
    doc_fractions = np.minimum(counts[:-1] / counts[-1], 1)
    return TfIdf(
        width,
        1 + np.log((1 + smoothing) / (doc_fractions + smoothing), dtype=np.float32),
    )


def _count_document_frequencies(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count documents per hash bucket. An extra, final bucket holds the total document count."""
    counts = np.zeros(_FREQUENCY_BUCKETS + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for text in batch["text"]:
            counts[_bucket_indices(shingle_counts(text.as_py(), width)[0])] += 1
    nonempty_buckets = np.flatnonzero(counts).astype(np.int32)
    yield pa.record_batch({"slot": nonempty_buckets, "n": counts[nonempty_buckets]})


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    The per-sample collision probability of two vectors equals their weighted Jaccard similarity.
    Random values are derived from shingle hashes, so sampling is deterministic across tasks.
    """

    def __init__(self, n_samples: int, seed: int):
        draws = _splitmix64(
            np.arange(5 * (n_samples + 1), dtype=np.uint64) * _GOLDEN_RATIO_64 + seed
        )
        self._streams = draws[:5, None]
        self._multipliers = draws[5:].astype(np.uint32).reshape(5, n_samples, 1) | 1
        # Reuse a scratch buffer: allocating arrays this large would cost more than the arithmetic.
        self._space = np.empty((5, n_samples * _SAMPLING_BLOCK), np.uint32)

    def signature(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a 32-bit hash of the selected shingle and its quantised weight for each sample."""
        min_log_a, min_hashes = np.inf, np.uint64(0)
        for start in range(0, len(shingles), _SAMPLING_BLOCK):
            block = slice(start, start + _SAMPLING_BLOCK)
            log_a, hashes = self._draw(shingles[block], weights[block])
            min_log_a, min_hashes = np.minimum(log_a, min_log_a), np.where(
                log_a < min_log_a, hashes, min_hashes
            )
        return _splitmix64(min_hashes).astype(np.int32)

    def _uniforms(self, shingles: np.ndarray) -> np.ndarray:
        """Return uniform values in the open interval (0, 1), with shape (5, samples, shingles)."""
        seeds = _splitmix64(shingles + self._streams).astype(np.uint32)[:, None, :]
        shape = np.broadcast_shapes(seeds.shape, self._multipliers.shape)
        bits = np.multiply(
            seeds, self._multipliers, out=np.ndarray(shape, np.uint32, self._space)
        )
        bits >>= 9
        bits |= _ODD_FLOAT_FROM_ONE
        return np.subtract(bits.view(np.float32), 1, out=bits.view(np.float32))

    def _draw(
        self, shingles: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sample's minimum ``ln a`` (in Ioffe's notation) and the corresponding hash."""
        r, c, beta, t, scratch = self._uniforms(shingles)
        for gamma, factor in ((r, t), (c, scratch)):
            gamma *= factor
            np.negative(np.log(gamma, out=gamma), out=gamma)
        # t = floor(ln weight / r + beta), and ln a = ln c - r (t - beta + 1).
        np.divide(np.log(weights, dtype=np.float32), r, out=t)
        np.floor(np.add(t, beta, out=t), out=t)
        np.subtract(t, beta, out=scratch)
        scratch += 1
        scratch *= r
        log_a = np.subtract(np.log(c, out=c), scratch, out=c)

        min_index = np.arange(len(log_a)), log_a.argmin(axis=1)
        weight_level = t[min_index].astype(np.int64).view(np.uint64)
        return (
            log_a[min_index],
            shingles[min_index[1]] + weight_level * _GOLDEN_RATIO_64,
        )


class VectorSet:
    """Sparse vectors in compressed sparse row (CSR) layout for one-to-many comparisons."""

    def __init__(self, vectors: Sequence[tuple[np.ndarray, np.ndarray]]):
        shingles, weights = zip(*vectors, strict=True)
        vocabulary, self._columns = np.unique(
            np.concatenate(shingles), return_inverse=True
        )
        self._weights = np.concatenate(weights)
        self._borders = sizes_to_offsets(list(map(len, shingles)))
        self._totals = np.add.reduceat(self._weights, self._borders[:-1])
        self._dense = np.zeros(len(vocabulary))

    def jaccard(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact weighted Jaccard similarity of the query vector to each candidate.

        Both arguments are vector indices, and ``candidates`` must be in ascending order.
        """
        query_slice = slice(*self._borders[query : query + 2])
        offsets = self._borders[candidates[0] : candidates[-1] + 2]
        candidate_slice = slice(offsets[0], offsets[-1])
        self._dense[self._columns[query_slice]] = self._weights[query_slice]
        min_weights = np.minimum(
            self._dense[self._columns[candidate_slice]], self._weights[candidate_slice]
        )
        self._dense[self._columns[query_slice]] = 0
        intersection = np.add.reduceat(min_weights, offsets[:-1] - offsets[0])[
            candidates - candidates[0]
        ]
        return intersection / (
            self._totals[query] + self._totals[candidates] - intersection
        )
