"""Language identification using bit-sliced Bloom filters of character n-grams.

The filters of all languages share one table, with one bit per language in each slot. The bitwise
AND of an n-gram's slots is therefore a bitmask of the languages that contain it. The predicted
language is the one with the most matches, after correcting for its filter's false positive rate.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farfield.functions.frames import aggregate, create_local_df
from farfield.kernels.batches import column_to_numpy
from farfield.llm.texts import (
    kernel_column,
    portions,
    splitmix64,
    split_words,
    text_or_empty,
    with_kernel_columns,
)
from farfield.sources.scratch import materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4

# Shorter n-grams identify little more than the script of a text.
MIN_DISCRIMINATIVE_NGRAM_LENGTH = 3

# 1/FOLDS of the labeled texts are held out for calibration. A language's threshold is MARGIN times the
# LOW_QUANTILE quantile of their discriminative n-gram match rates, so mixed-language texts still pass.
FOLDS, LOW_QUANTILE, MARGIN = 5, 0.05, 0.5

# An n-gram's Bloom filter probes are consecutive bit fields of its 64-bit hash.
PROBES, SLOT_BITS = 3, 21
N_BLOOM_SLOTS = 1 << SLOT_BITS

# Limits the table, which is broadcast to every executor, to 64 MiB.
MAX_LANGUAGES = 256

# Chunk size, in bytes of distinct words, that bounds how many n-grams are in memory at once.
WORD_BYTES = 128 << 10


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters, where bit ``i`` of each ``table`` row belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    table: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        return np.array(
            [
                _get_language_bit(self.table, i).mean() ** PROBES
                for i in range(len(self.languages))
            ]
        )


def _get_language_bit(masks: np.ndarray, lang_idx: int) -> np.ndarray:
    return (masks[:, lang_idx // 8] >> (lang_idx % 8)) & 1


def word_ngrams(words: pa.Array, min_length: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram in each run of letters, padded with a blank on both sides."""
    text = "\n".join(["", *words.to_numpy(zero_copy_only=False), ""])
    text = unicodedata.normalize("NFC", text.lower())
    code_points = np.frombuffer(
        (text + " " * MAX_NGRAM_LENGTH).encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    symbols = (code_points * is_letter).astype(np.uint64)
    n_chars = len(text)
    word_idx = np.cumsum(code_points[:n_chars] == ord("\n")) - 1

    hashes = np.zeros(n_chars, np.uint64)
    is_contiguous = np.ones(n_chars, bool)
    ngrams_by_length = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = splitmix64(hashes ^ symbols[offset : offset + n_chars])
        if offset >= 2:
            is_contiguous &= is_letter[offset - 1 : offset - 1 + n_chars]
        is_valid = (
            is_contiguous
            if offset >= 2
            else is_letter[:n_chars] | is_letter[offset : offset + n_chars]
        )
        ngrams_by_length.append((word_idx[is_valid], hashes[is_valid]))
    return tuple(map(np.concatenate, zip(*ngrams_by_length[min_length - 1 :])))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_indices = column_to_numpy(batch, "language")
        for lang_idx in np.unique(lang_indices):
            for texts in portions(
                batch.column("text").filter(lang_indices == lang_idx)
            ):
                _, word_idx, words = split_words(texts)
                ngram_word_idx, hashes = word_ngrams(words)
                weights = np.bincount(word_idx, minlength=len(words))[ngram_word_idx]
                ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(ngrams.indices.to_numpy(), weights).astype(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "language": np.full(len(counts), lang_idx),
                        "gram": ngrams.dictionary,
                        "n": counts,
                    }
                )


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 20_000,
    min_share: float = 2e-6,
    min_ratio: float = 0.2,
) -> LanguageModel:
    """Fit a Bloom filter for each non-null ``lang`` on the full ``text`` of its documents.

    Languages with more than ``docs_per_language`` documents are downsampled to about that many by
    hashing ``doc_id``. An n-gram is added to a language's filter if its relative frequency is at
    least ``min_share``, which bounds the filter's fill ratio, and at least ``min_ratio`` times its
    highest relative frequency in any language, which excludes quoted foreign text. Null texts add
    no n-grams, and duplicate rows are counted each time. With no labeled rows, the model is empty.
    """
    spark = docs.sparkSession
    labeled_df = docs.filter("lang IS NOT NULL").select("doc_id", "lang", "text")
    doc_counts = (
        labeled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    table = np.zeros((N_BLOOM_SLOTS, -(-len(doc_counts) // 8)), np.uint8)
    if not doc_counts:
        return LanguageModel((), table)

    sample_rates = [
        (lang, lang_idx, docs_per_language / n_docs)
        for lang_idx, (lang, n_docs) in enumerate(doc_counts)
    ]
    sample_rates = F.broadcast(
        create_local_df(spark, sample_rates, "lang STRING, language INT, rate DOUBLE")
    )
    sampled_df = labeled_df.join(sample_rates, "lang").filter(
        "pmod(xxhash64(doc_id), 1000000000000) < rate * 1e12"
    )
    counts_df = sampled_df.select(
        "language", text_or_empty("text").alias("text")
    ).mapInArrow(_count_ngrams, "language INT, gram BIGINT, n BIGINT")
    counts_df = materialize(aggregate(counts_df, ["language", "gram"], n="sum(n)"))
    totals_df = F.broadcast(aggregate(counts_df, ["language"], total="sum(n)"))
    shares_df = counts_df.join(totals_df, "language").selectExpr(
        "language", "gram", "n / total AS share"
    )
    ngrams_df = (
        shares_df.filter(F.col("share") >= min_share)
        .withColumn("largest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= min_ratio * F.col("largest"))
    )
    _populate_bloom_filters(table, ngrams_df)
    return LanguageModel(tuple(lang for lang, _ in doc_counts), table)


def _populate_bloom_filters(table: np.ndarray, ngrams_df: DataFrame) -> None:
    """Set the bits for each ``language, gram`` in place. Slots are collected as bitmaps, 64 per row."""
    probes_sql = ", ".join(
        f"shiftright(gram, {probe * SLOT_BITS}) & {N_BLOOM_SLOTS - 1}"
        for probe in range(PROBES)
    )
    slots_df = ngrams_df.selectExpr("language", f"explode(array({probes_sql})) AS slot")
    slots_df = slots_df.selectExpr(
        "language", "slot DIV 64 AS stripe", "shiftleft(1L, INT(slot % 64)) AS bit"
    )
    for batch in (
        aggregate(slots_df, ["language", "stripe"], bits="bit_or(bit)")
        .toArrow()
        .to_batches()
    ):
        bits = np.unpackbits(
            column_to_numpy(batch, "bits").astype("<i8").view(np.uint8),
            bitorder="little",
        )
        row_idx, offset = np.divmod(np.flatnonzero(bits), 64)
        byte, bit = np.divmod(column_to_numpy(batch, "language")[row_idx], 8)
        np.bitwise_or.at(
            table,
            (column_to_numpy(batch, "stripe")[row_idx] * 64 + offset, byte),
            np.uint8(1 << bit),
        )


def _count_word_matches(
    words: pa.Array, table: np.ndarray, n_languages: int, min_length: int
) -> np.ndarray:
    """Return one column per word: its n-gram count, followed by its match count for each language."""
    word_idx, hashes = word_ngrams(words, min_length)
    slots = (
        (hashes.view(np.int64) >> probe * SLOT_BITS) & (N_BLOOM_SLOTS - 1)
        for probe in range(PROBES)
    )
    masks = np.bitwise_and.reduce([table.take(slot, axis=0) for slot in slots])
    matches = [
        None,
        *(_get_language_bit(masks, lang_idx) for lang_idx in range(n_languages)),
    ]
    return np.array(
        [np.bincount(word_idx, weights, len(words)) for weights in matches],
        dtype=np.float64,
    )


def _score_texts(
    texts: pa.Array, table: np.ndarray, fp_rates: np.ndarray, min_length: int
) -> tuple:
    """Return each text's n-gram count and its false-positive-corrected match rates, one row per language."""
    totals = np.zeros((len(fp_rates) + 1, len(texts)))
    row_idx, word_idx, words = split_words(texts)
    if len(word_idx) and len(fp_rates):
        matches = [
            _count_word_matches(chunk, table, len(fp_rates), min_length)
            for chunk in portions(words, WORD_BYTES)
        ]
        totals = np.array(
            [
                np.bincount(row_idx, counts[word_idx], len(texts))
                for counts in np.hstack(matches)
            ]
        )
    return totals[0], (totals[1:] / np.maximum(totals[0], 1) - fp_rates) / np.maximum(
        1 - fp_rates, 1e-9
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, the corrected n-gram match rate.

    Texts are never truncated. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if the model is empty. Ties are broken by language name. All rows, including
    duplicates, are preserved. Existing columns are kept unless an output column has the same name.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.table)
    labels = pa.array([*model.languages, UNDETERMINED])
    fp_rates = model.false_positive_rates()[:, None]

    def kernel(texts: pa.Array) -> dict:
        ngram_counts, match_rates = _score_texts(
            texts, broadcast_table.value, fp_rates, 1
        )
        best_idx = np.where(
            ngram_counts > 0,
            match_rates.argmax(axis=0) if len(fp_rates) else 0,
            len(fp_rates),
        )
        score = match_rates.max(axis=0, initial=0).clip(0, 1)
        return {"lang_pred": labels.take(best_idx), "score": score}

    return with_kernel_columns(
        docs, text_or_empty(text_col), kernel, "lang_pred STRING, score DOUBLE"
    )


def _with_discriminative_share(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the discriminative n-gram count (``n_telling``) and their best match rate in any language (``share``)."""
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.table)
    fp_rates = model.false_positive_rates()[:, None]

    def kernel(texts: pa.Array) -> dict:
        ngram_counts, match_rates = _score_texts(
            texts, broadcast_table.value, fp_rates, MIN_DISCRIMINATIVE_NGRAM_LENGTH
        )
        return {
            "n_telling": ngram_counts,
            "share": match_rates.max(axis=0, initial=0).clip(0, 1),
        }

    return with_kernel_columns(
        docs, text_or_empty("text"), kernel, "n_telling DOUBLE, share DOUBLE"
    )


def calibrate_language_thresholds(docs: DataFrame) -> dict[str, float]:
    """Return the minimum 3- and 4-gram match rate for a text to be accepted as each ``lang``.

    Thresholds are measured on a holdout set with a model fitted on the remaining labeled texts.
    Duplicate texts always fall in the same split. A language gets no threshold if none of its
    holdout texts contains a letter.
    """
    labeled_df = docs.filter("lang IS NOT NULL").select("doc_id", "lang", "text")
    is_holdout = f"pmod(xxhash64(text), {FOLDS}) = 0"
    scored_df = _with_discriminative_share(
        labeled_df.filter(is_holdout),
        fit_language_model(labeled_df.filter(f"NOT {is_holdout}")),
    )
    quantile_sql = (
        f"percentile(IF(n_telling > 0, round(share, 3), NULL), {LOW_QUANTILE})"
    )
    quantiles_df = aggregate(scored_df, ["lang"], low=quantile_sql).filter(
        "low IS NOT NULL"
    )
    return {lang: MARGIN * match_rate for lang, match_rate in quantiles_df.collect()}


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Filter to rows whose ``text`` scores at least ``min_score`` in one of the model's languages.

    On its own, this mostly rejects texts in other scripts. Given ``thresholds`` from
    :func:`calibrate_language_thresholds`, a text is also dropped if its 3- and 4-gram match rate is
    more than three standard errors below its language's threshold, which tolerates a few rare words.
    Texts that are null or have no letters are always dropped. An empty model drops nothing else.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.table)
    fp_rates = model.false_positive_rates()[:, None]
    lang_thresholds = np.array(
        [(thresholds or {}).get(lang, 0.0) for lang in model.languages]
    )

    def kernel(texts: pa.Array) -> dict:
        _, scores = _score_texts(texts, broadcast_table.value, fp_rates, 1)
        ngram_counts, match_rates = _score_texts(
            texts, broadcast_table.value, fp_rates, MIN_DISCRIMINATIVE_NGRAM_LENGTH
        )
        score = scores.max(axis=0)
        cutoff = lang_thresholds[scores.argmax(axis=0)]
        cutoff = cutoff - 3 * np.sqrt(
            cutoff * (1 - cutoff) / np.maximum(ngram_counts, 1)
        )
        return {
            "known": (score > 0)
            & (score >= min_score)
            & (match_rates.max(axis=0, initial=0) >= cutoff)
        }

    return docs.filter(
        kernel_column(text_or_empty("text"), kernel, "known BOOLEAN")["known"]
    )
