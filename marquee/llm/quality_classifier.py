"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document. A label model uses their corpus-wide agreement to estimate each
function's accuracy and each document's probability of being good. These soft labels train a linear model on hashed
word and word-shape features, which generalises to documents where the labelling functions abstain or disagree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from marquee.llm.batches import (
    to_list_array,
    apply_in_arrow,
    map_in_arrow,
    pack_binary,
    rebatch_by_size,
    segment_sums,
    make_text_udf,
    unpack_binary,
)
from marquee.llm.expressions import text_or_empty, with_struct_fields
from marquee.llm.weak_labels import (
    CONTINUATION_BYTE,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    TextProfile,
    apply_labelling_functions,
)
from marquee.llm.words import splitmix64

NUM_FEATURES = 2**16
MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.5
_SHARD_ROWS = 2_500
_DESCENT_STEPS = 250
_L2_PENALTY = 1e-5


def _hash_features(profile: TextProfile) -> list[np.ndarray]:
    """Return hashed feature indices per word: the word, its shape, ending and repetition, and its text's size class."""
    words = profile.words
    length_class = np.minimum(words.ends - words.starts, 15) // 4
    shape = (
        length_class * CONTINUATION_BYTE + profile.kinds[words.starts]
    ) * CONTINUATION_BYTE + profile.last_kinds
    repetition = 2 * profile.echoes + profile.stutters
    size_class = np.minimum(np.log2(words.counts + 1), 6).astype(np.int64)[words.rows]
    families = (shape, profile.last_kinds.astype(np.int64), repetition, size_class)
    hashes = [
        words.hashes,
        *(
            splitmix64(((codes << 8) + n).view(np.uint64))
            for n, codes in enumerate(families)
        ),
    ]
    return [(values % NUM_FEATURES).view(np.int64) for values in hashes]


def _build_sparse_features(profile: TextProfile) -> dict[str, pa.Array]:
    """Build a sparse vector per text: indices in `features`, and counts normalised by word count in `shares`."""
    words = profile.words
    flat_indices = np.concatenate(
        [words.rows * NUM_FEATURES + features for features in _hash_features(profile)]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, features = np.divmod(flat_indices, NUM_FEATURES)
    offsets = np.searchsorted(rows, np.arange(len(words.counts) + 1))
    freqs = counts / words.counts[rows]
    return {
        "features": pack_binary(features.astype(np.int32), offsets),
        "shares": pack_binary(freqs.astype(np.float32), offsets),
    }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _count_votes(
    texts: DataFrame, labellers: Sequence[LabellingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns in the corpus (at most `3 ** len(labellers)`) and their counts."""

    def compute_votes(batch: pa.Array) -> pa.Array:
        votes = apply_labelling_functions(TextProfile(batch), labellers)
        return to_list_array(votes.ravel(), np.arange(len(votes) + 1) * len(labellers))

    votes_df = texts.select(
        make_text_udf(texts.sparkSession, compute_votes, "array<tinyint>")(
            "text"
        ).alias("votes")
    )
    rows = sorted(votes_df.groupBy("votes").count().collect())
    return np.reshape([votes for votes, _ in rows], (-1, len(labellers))), np.array(
        [count for _, count in rows]
    )


def _build_training_examples(
    texts: DataFrame, labellers: Sequence[LabellingFunction], label_model: LabelModel
) -> DataFrame:
    """Return the features and soft label (`good`) of each distinct text that has at least one word."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            profile = TextProfile(batch["text"])
            labels = label_model.posterior(
                apply_labelling_functions(profile, labellers)
            )
            examples = pa.record_batch(
                {
                    "checksum": batch["checksum"],
                    "good": labels,
                    **_build_sparse_features(profile),
                }
            )
            yield examples.filter(profile.words.counts > 0)

    examples_df = map_in_arrow(
        texts, featurize, "checksum long, good double, features binary, shares binary"
    )
    return examples_df.dropDuplicates(["checksum"])


def _fit_shard(examples: pa.Table) -> pa.Table:
    """Fit L2-regularised logistic regression on soft labels with Nesterov accelerated gradient descent.

    A text's feature values sum to 1 within each of the five feature families. This bounds the curvature of the loss by
    5/4, so a fixed step size is safe, and it removes the need for an intercept.
    """
    examples = examples.sort_by("checksum")
    features, offsets = unpack_binary(examples["features"], np.int32)
    features = features.astype(np.int64)
    freqs = unpack_binary(examples["shares"], np.float32)[0].astype(np.float64)
    labels = examples["good"].to_numpy()
    lengths = np.diff(offsets)
    weights = lookahead = np.zeros(NUM_FEATURES)
    for step in range(_DESCENT_STEPS):
        errors = (
            _sigmoid(
                segment_sums(lookahead.take(features) * freqs, offsets, np.float64)
            )
            - labels
        )
        gradient = (
            np.bincount(
                features, np.repeat(errors / len(labels), lengths) * freqs, NUM_FEATURES
            )
            + _L2_PENALTY * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / (5 / 4 + _L2_PENALTY)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return pa.table({"examples": [len(labels)], "weights": [weights.tobytes()]})


@dataclass(frozen=True)
class QualityClassifier:
    """A linear quality model and the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_training_rows: int = MAX_TRAINING_ROWS,
        text_col: str = "text",
    ) -> QualityClassifier:
        """Fit the label model on all rows and the linear model on a sample of up to roughly `max_training_rows`.

        Rows are sampled and deduplicated by text hash. Shards of the sample are fitted in parallel and their weights
        averaged. If the corpus has no words, the resulting model scores any text that has words as 0.5.
        """
        texts = docs.select(text_or_empty(text_col).alias("text"))
        votes, counts = _count_votes(texts, labellers)
        label_model = LabelModel.fit(votes, counts)
        total = max(int(counts.sum()), 1)
        sample_df = texts.withColumn("checksum", xxhash64("text")).where(
            f"pmod(checksum, {total}) < {max_training_rows}"
        )
        shard = pmod(
            xxhash64("checksum"),
            lit(math.ceil(min(total, max_training_rows) / _SHARD_ROWS)),
        )
        examples = _build_training_examples(
            sample_df, labellers, label_model
        ).withColumn("shard", shard)
        fits = sorted(
            apply_in_arrow(
                examples, ["shard"], _fit_shard, "examples long, weights binary"
            ).collect()
        )
        weights = sum(
            (fit.examples * np.frombuffer(fit.weights) for fit in fits),
            np.zeros(NUM_FEATURES),
        )
        return cls(label_model, weights / max(sum(fit.examples for fit in fits), 1))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability that each text is good."""
        profile = TextProfile(texts)
        words = profile.words
        totals = segment_sums(
            sum(self.weights[indices] for indices in _hash_features(profile)),
            words.offsets,
            np.float64,
        )
        return np.where(
            words.counts > 0, _sigmoid(totals / np.maximum(words.counts, 1)), 0.0
        )

    def _scores(self, docs: DataFrame, text_col: str) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
            "double",
        )
        return score_udf(text_or_empty(text_col))

    def score(
        self, docs: DataFrame, *, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Add `quality_score` and `kept` to every row, including duplicates, in one scan without a shuffle.

        Texts are never truncated. The `threshold` is inclusive. Null texts and texts with no words score 0.
        """
        scored_df = with_struct_fields(
            docs,
            struct(self._scores(docs, text_col).alias("quality_score")),
            ["quality_score"],
        )
        return scored_df.withColumn("kept", col("quality_score") >= threshold)

    def keep_good(
        self, docs: DataFrame, *, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`, without adding columns."""
        return docs.where(self._scores(docs, text_col) >= threshold)
