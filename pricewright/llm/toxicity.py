"""Document toxicity scoring and toxic span detection with a word tagger.

The tagger is trained on word-level labels. With only document-level labels, these are derived from *cues*: words and
stems that occur in many contexts but rarely outside toxic documents. There is no built-in word list.
"""

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import (
    HashIndex,
    changes,
    merge_spans,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from pricewright.llm.batches import (
    Columns,
    to_list_array,
    map_texts,
    matrix_to_list_array,
    apply_text_udf,
    build_struct_lists,
    with_struct_fields,
)
from pricewright.llm.crf import TagOdds, Tagger, fit_tagger, extract_word_features
from pricewright.llm.fitting import sample_labelled_documents, minimise, sigmoid
from pricewright.llm.tokens import Words
from pricewright.runtime.layout import repartition_if_small
from pricewright.runtime.storage import cached_on_disk

MIN_CUE_CONTEXTS = 3
MIN_CUE_PRECISION = 0.8

_SCORE_SCHEMA = "score double, toxic_words double, spans array<struct<start: int, end: int, probability: double>>"
_SEQUENCE_SCHEMA = "tokens array<string>, tags array<boolean>"
_UNCALIBRATED_WEIGHTS = (0.0, 1.0, 0.0, 0.0)
_SEQUENCE_WORDS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger with logistic calibration weights. Uncalibrated, a text's score is its maximum word probability."""

    tagger: Tagger
    calibration: np.ndarray = field(
        default_factory=lambda: np.array(_UNCALIBRATED_WEIGHTS)
    )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, the expected number of ``toxic_words``, and the toxic ``spans``.

        A span is a run of words with marginal probability of at least 0.5, given as zero-based, half-open code point
        offsets. Null texts and texts without words score 0. Each row is scored independently on its full text, so
        scoring needs no shuffle.
        """
        return with_struct_fields(
            repartition_if_small(docs),
            apply_text_udf(self._score, _SCORE_SCHEMA, F.make_valid_utf8("text")),
        )

    def _score(self, texts: pa.Array) -> Columns:
        words = Words.terms(texts)
        odds = self.tagger.odds(words)
        marginals = odds.marginals
        toxic_idx = np.flatnonzero(marginals >= 0.5)
        text_ids, starts, ends = merge_spans(
            words.owners[toxic_idx], toxic_idx, toxic_idx + 1
        )
        char_starts, char_ends = words.character_spans(starts, ends)
        max_marginals = np.maximum.reduceat(
            marginals[toxic_idx], sizes_to_offsets(ends - starts)[:-1]
        )
        return {
            "score": sigmoid(
                _build_calibration_features(words, odds) @ self.calibration
            )
            * (words.counts > 0),
            "toxic_words": np.bincount(words.owners, marginals, len(texts)),
            "spans": build_struct_lists(
                text_ids,
                len(texts),
                start=char_starts,
                end=char_ends,
                probability=max_marginals,
            ),
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 40_000,
    max_bytes: int = 128 << 20,
    max_cues: int = 300_000,
) -> ToxicityModel:
    """Fit a toxicity model using the ``doc_id`` and ``toxic`` (0 or 1) columns of ``labels``.

    Training uses a sample capped at ``max_documents`` distinct texts and ``max_bytes``. The ``max_cues`` features with
    the most distinct contexts in toxic texts are the cue candidates. Null labels are ignored, and conflicting labels
    resolve to toxic. Unless both classes are present, the model flags nothing as toxic.
    """
    int_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    with cached_on_disk(
        sample_labelled_documents(docs, int_labels, max_documents, max_bytes)
    ) as sample:
        cues = _find_cues(sample, max_cues)
        with cached_on_disk(
            map_texts(sample, partial(_label_words, HashIndex(cues)), _SEQUENCE_SCHEMA)
        ) as sequences:
            tagger = fit_tagger(sequences, cues)
        return (
            ToxicityModel(tagger, _calibrate(tagger, sample))
            if len(cues)
            else ToxicityModel(tagger)
        )


def _build_calibration_features(words: Words, odds: TagOdds) -> np.ndarray:
    """Build per-text features: intercept, maximum word log odds, and log1p of expected toxic and total word counts."""
    max_odds = np.full(len(words.counts), 1e-9)
    max_odds[words.counts > 0] = np.maximum.reduceat(
        odds.overall, words.bounds[:-1][words.counts > 0]
    )
    expected_toxic = np.bincount(words.owners, odds.marginals, len(words.counts))
    return np.column_stack(
        (
            np.ones(len(expected_toxic)),
            np.log(max_odds),
            np.log1p(expected_toxic),
            np.log1p(words.counts),
        )
    )


def _calibrate(tagger: Tagger, sample: DataFrame) -> np.ndarray:
    def extract_features(rows: pa.RecordBatch) -> Columns:
        words = Words.terms(rows["text"])
        batch_features = matrix_to_list_array(
            _build_calibration_features(words, tagger.odds(words))
        )
        return {"draw": rows["draw"], "label": rows["label"], "terms": batch_features}

    rows = (
        map_texts(sample, extract_features, "draw long, label int, terms array<double>")
        .toArrow()
        .sort_by("draw")
    )
    features = (
        rows["terms"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    is_toxic = rows["label"].to_numpy() > 0

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        return (
            np.logaddexp(0, logits).sum() - logits[is_toxic].sum(),
            (sigmoid(logits) - is_toxic) @ features,
        )

    return minimise(
        compute_loss_and_gradient, np.array(_UNCALIBRATED_WEIGHTS), penalty=5.0
    )


def _find_cues(sample: DataFrame, max_cues: int) -> np.ndarray:
    """Return high-precision features that are statistically significant or rank first in most of their toxic texts."""
    toxic_docs = sample.filter(F.col("label") > 0)
    base_rate = toxic_docs.count() / max(sample.count(), 1)
    if base_rate in (0, 1):
        return np.zeros(0, np.uint64)
    # Count distinct contexts rather than documents, so near-duplicates of a toxic text don't turn its words into cues.
    feature_stats = (
        map_texts(
            toxic_docs, _extract_first_contexts, "feature long, context long, uses long"
        )
        .groupBy("feature")
        .agg(
            F.count_distinct("context").alias("contexts"),
            F.count("*").alias("texts"),
            F.avg("uses").alias("uses"),
        )
        .filter(F.col("contexts") >= MIN_CUE_CONTEXTS)
        .orderBy(F.desc("contexts"), "feature")
        .limit(max_cues)
        .toArrow()
    )
    features, n_contexts, n_toxic, mean_frequency = (
        column.to_numpy() for column in feature_stats.columns
    )
    features = features.view(np.uint64)
    precision = n_toxic / (
        n_toxic + _count_texts(sample.filter(F.col("label") <= 0), features)
    )
    # Log-likelihood ratio (LLR) against the null hypothesis that the feature is independent of the label.
    llr = n_contexts * (
        precision * np.log(precision / base_rate)
        + (1 - precision) * np.log(np.maximum(1 - precision, 1e-12) / (1 - base_rate))
    )
    candidates = np.flatnonzero(
        (precision >= MIN_CUE_PRECISION) & (precision > base_rate)
    )
    ranked = candidates[np.lexsort((-mean_frequency[candidates], -llr[candidates]))]
    is_top_ranked = (
        2 * _count_texts(toxic_docs, features[ranked], only_first=True)
        > n_toxic[ranked]
    )
    return features[
        ranked[is_top_ranked | (llr[ranked] > np.log(10 * len(features) + 1))]
    ]


def _extract_first_contexts(rows: pa.RecordBatch) -> Columns:
    """Return each text's distinct features, with their frequency and a context hash of their first occurrence."""
    words = Words.terms(rows["text"])
    contexts = mix64(
        mix64(words.neighbour_hashes(-1)) + words.hashes
    ) + words.neighbour_hashes(1)
    word_idx, hashes = extract_word_features(words)
    text_feature_keys = mix64(hashes) + words.owners[word_idx].view(np.uint64)
    _, first_idx, counts = np.unique(
        text_feature_keys, return_index=True, return_counts=True
    )
    return {
        "feature": hashes[first_idx].view(np.int64),
        "context": contexts[word_idx[first_idx]].view(np.int64),
        "uses": counts,
    }


def _count_texts(
    docs: DataFrame, features: np.ndarray, only_first: bool = False
) -> np.ndarray:
    """Return each feature's document frequency. With ``only_first``, count only each text's earliest-listed feature."""
    index = HashIndex(features)

    def count_batch(rows: pa.RecordBatch) -> Columns:
        words = Words.terms(rows["text"])
        word_idx, hashes = extract_word_features(words)
        matches, feature_idx = index.find(hashes)
        pairs = np.sort(words.owners[word_idx[matches]] << 32 | feature_idx)
        counts = np.bincount(
            pairs[changes(pairs >> 32 if only_first else pairs)] & 0xFFFFFFFF
        )
        return {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}

    partial_counts = map_texts(docs, count_batch, "feature long, texts long")
    feature_idx, n_texts = (
        partial_counts.groupBy("feature").sum("texts").toArrow().columns
    )
    return np.bincount(feature_idx.to_numpy(), n_texts.to_numpy(), len(features))


def _label_words(cues: HashIndex, rows: pa.RecordBatch) -> Columns:
    """Build short training sequences: all with a cue, plus one sampled per text. Tag cues in toxic texts only."""
    words = Words.terms(rows["text"])
    word_idx, hashes = extract_word_features(words)
    cue_idx = word_idx[cues.find(hashes)[0]]
    tags = np.zeros(len(words.starts), bool)
    tags[cue_idx] = rows["label"].to_numpy()[words.owners[cue_idx]] > 0
    sampled_idx = (
        words.bounds[:-1] + rows["draw"].to_numpy() % np.maximum(words.counts, 1)
    )[words.counts > 0]
    selected_idx = np.append(cue_idx, sampled_idx)
    starts = np.unique(
        selected_idx
        - (selected_idx - words.bounds[words.owners[selected_idx]]) % _SEQUENCE_WORDS
    )
    sizes = np.minimum(words.bounds[words.owners[starts] + 1] - starts, _SEQUENCE_WORDS)
    token_idx = concat_ranges(starts, sizes)
    offsets = sizes_to_offsets(sizes)
    tokens = pa.array(words.excerpts(token_idx, token_idx + 1), pa.string())
    return {
        "tokens": to_list_array(offsets, tokens),
        "tags": to_list_array(offsets, tags[token_idx]),
    }
