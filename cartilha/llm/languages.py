"""Language identification that treats every document as a mixture of languages.

Each text is split into short chunks, whose byte n-grams give their likelihood in each language.
Expectation-maximisation (EM) estimates the share of chunks in each language. A language is added
to a document's set only if it improves the log-likelihood by more than a penalty. See Lui,
Lau and Baldwin, 2014, "Automatic detection and language identification of multilingual documents".
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartilha.llm.batches import (
    annotate_text,
    limit_arrow_batch_size,
    to_list_array,
    sizes_to_offsets,
    sanitize_text,
    chunk_slices,
)

UNDETERMINED = "und"

_CHUNK_BYTES = 16
_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
# Smoothing weight of the background n-gram distribution, which is pooled over all languages.
_BACKGROUND_SHARE = 0.02
_EM_STEPS = 12
_MIN_LOG_LIKELIHOOD = -60
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters else 0x20
    for byte in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log probabilities of the n-gram hash buckets."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Fit an n-gram model on the full text of every labelled row, including duplicate rows.

    The model takes half a megabyte per language, regardless of corpus size. ``max_languages``
    bounds its size: more distinct labels than that raise ``ValueError``, since such a column is
    unlikely to contain languages.
    """
    training_df = labelled_docs.select(
        col(label_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    training_df = training_df.filter(col("lang").isNotNull())
    doc_counts = dict(
        sorted(training_df.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{label_col} has more than max_languages={max_languages} values"
        )
    languages = tuple(doc_counts)

    count_ngrams = partial(_count_ngrams, languages)
    partition_counts = limit_arrow_batch_size(training_df).mapInArrow(
        count_ngrams, "lang int, slot int, n long"
    )
    totals = (
        partition_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts[totals["lang"].to_numpy(), totals["slot"].to_numpy()] = totals[
        "n"
    ].to_numpy()

    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    background = (frequencies.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(languages) + 1)
    smoothed = (1 - _BACKGROUND_SHARE) * frequencies + _BACKGROUND_SHARE * background
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        languages, np.log(priors / priors.sum()), np.log(smoothed, dtype="f4")
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 8.0
) -> DataFrame:
    """Add ``languages``, the languages of each full text and their shares, largest first.

    ``lang_pred`` is the top language, with ties broken alphabetically, and ``score`` is its share.
    Each additional language must improve the log-likelihood by more than ``penalty`` plus half the
    log of the number of chunks. Only the text column is used.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Rows are processed independently, including duplicates, and empty input gives
    empty output. Other columns are preserved unless an output column has the same name.
    """
    return annotate_text(
        docs, text_col, lambda: partial(_predict, model, penalty), _PREDICTION_SCHEMA
    )


def _ngram_buckets(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets, one column per chunk, and the number of chunks per text.

    The last chunk of each text is zero-padded. N-grams that overlap the padding get bucket 0.
    """
    tokenised = (
        text.lower().encode().translate(_LETTERS_ONLY).split() for text in texts
    )
    normalised = [b" %b " % b" ".join(words) for words in tokenised]
    chunk_counts = [len(encoded) // _CHUNK_BYTES + 1 for encoded in normalised]
    padded = [
        encoded.ljust(n * _CHUNK_BYTES, b"\0")
        for encoded, n in zip(normalised, chunk_counts, strict=True)
    ]
    data = np.frombuffer(b"".join([*padded, bytes(max(_ORDERS))]), np.uint8)

    length = sum(chunk_counts) * _CHUNK_BYTES
    ngrams = np.zeros(length, np.uint32)
    is_valid = np.ones(length, bool)
    buckets = []
    for order in range(1, max(_ORDERS) + 1):
        next_bytes = data[order - 1 : order - 1 + length]
        ngrams = ngrams << 8 | next_bytes
        is_valid &= next_bytes > 0
        if order in _ORDERS:
            hashed = (ngrams * _GOLDEN_RATIO_32 >> 32 - _BUCKET_BITS) * is_valid
            buckets.append(hashed.reshape(-1, _CHUNK_BYTES).T)
    return np.concatenate(buckets).astype(np.intp, order="C"), np.array(chunk_counts)


def _count_ngrams(
    languages: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in chunk_slices(pc.binary_length(texts).to_numpy()):
                buckets, _ = _ngram_buckets(texts[row_slice].to_pylist())
                counts[language] += np.bincount(buckets.ravel(), minlength=_NUM_BUCKETS)
    for language, bucket_counts in counts.items():
        used_buckets = np.flatnonzero(bucket_counts[1:]).astype(np.int32) + 1
        language_ids = np.full(len(used_buckets), languages.index(language), np.int32)
        yield pa.record_batch(
            {
                "lang": language_ids,
                "slot": used_buckets,
                "n": bucket_counts[used_buckets],
            }
        )


def _fit_mixture(
    likelihoods: np.ndarray,
    chunk_counts: np.ndarray,
    allowed: np.ndarray,
    steps: int = _EM_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the ``allowed`` languages and return each text's shares and log-likelihood."""
    offsets = sizes_to_offsets(chunk_counts)[:-1]
    shares = allowed / allowed.sum(axis=0)
    for _ in range(steps):
        joint = likelihoods * np.repeat(shares, chunk_counts, axis=1)
        shares = (
            np.add.reduceat(joint / joint.sum(axis=0), offsets, axis=1) / chunk_counts
        )
    mixture_likelihoods = (likelihoods * np.repeat(shares, chunk_counts, axis=1)).sum(
        axis=0
    )
    return shares, np.add.reduceat(np.log(mixture_likelihoods), offsets)


def _language_shares(
    model: LanguageModel, penalty: float, texts: Sequence[str]
) -> np.ndarray:
    """Estimate each text's language shares by greedy forward selection.

    Start from the best single language and add the next largest while the log-likelihood gain
    exceeds the penalty.
    """
    buckets, chunk_counts = _ngram_buckets(texts)
    # Every byte is in several n-grams, and should count as evidence only once.
    log_likelihoods = np.array(
        [row.take(buckets).sum(axis=0) for row in model.log_probabilities], float
    )
    log_likelihoods = (
        (log_likelihoods - log_likelihoods.max(axis=0)) / sum(_ORDERS)
    ).clip(min=_MIN_LOG_LIKELIHOOD)
    likelihoods = np.exp(log_likelihoods)

    text_indices = np.arange(len(texts))
    monolingual_scores = np.add.reduceat(
        log_likelihoods, sizes_to_offsets(chunk_counts)[:-1], axis=1
    )
    best_language = (monolingual_scores + model.log_priors[:, None]).argmax(axis=0)
    selected = np.arange(len(log_likelihoods))[:, None] == best_language
    shares = selected.astype(float)
    scores = monolingual_scores[best_language, text_indices]

    unconstrained_shares, _ = _fit_mixture(
        likelihoods, chunk_counts, np.ones_like(selected)
    )
    active = np.ones(len(texts), bool)
    while active.any() and not selected.all():
        selected[
            np.where(selected, -1, unconstrained_shares).argmax(axis=0), text_indices
        ] = True
        new_shares, new_scores = _fit_mixture(likelihoods, chunk_counts, selected)
        active &= new_scores - scores > penalty + np.log(chunk_counts) / 2
        shares[:, active], scores[active] = new_shares[:, active], new_scores[active]
    return shares.T.clip(0, 1)


def _predict(model: LanguageModel, penalty: float, column: pa.Array) -> dict:
    texts = column.to_pylist()
    labels = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    rows_with_letters = [
        row for row, text in enumerate(texts) if any(map(str.isalpha, text))
    ]
    if rows_with_letters and model.languages:
        shares[rows_with_letters, :-1] = _language_shares(
            model, penalty, [texts[row] for row in rows_with_letters]
        )

    ranking = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, ranking, axis=1)
    present = sorted_shares > 0
    mixture = {"lang": labels.take(ranking[present]), "share": sorted_shares[present]}
    return {
        "lang_pred": labels.take(
            np.where(present[:, 0], ranking[:, 0], len(labels) - 1)
        ),
        "score": sorted_shares[:, 0],
        "languages": to_list_array(present.sum(axis=1), mixture),
    }
