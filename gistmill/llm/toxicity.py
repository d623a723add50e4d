"""Score toxicity with a sentence-level support vector machine (SVM) and a subsequence kernel.

The kernel between two sentences is the sum of `SubsequenceKernel` over all word pairs. A Nystroem
approximation makes the model linear, so a sentence's margin is a sum of word scores, and each
distinct word is compared with the landmarks only once.

Labels are document-level, and most sentences in a toxic document are non-toxic. Training therefore
uses multiple-instance learning (Andrews et al., NIPS 2002): in each round, the highest-scoring
sentences of toxic documents become positives and those of non-toxic documents become hard
negatives. Finally, logistic calibration maps a document's sentence margins to a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.arrays import (
    WordCache,
    flatten_values,
    list_array,
    sizes_to_offsets,
    parent_indices,
)
from gistmill.llm.expressions import ngram_hashes
from gistmill.llm.frames import apply_arrow_udf, extend, cache_per_worker
from gistmill.llm.linear_models import fit_logistic, fit_svm, sigmoid
from gistmill.llm.sentences import split_sentences
from gistmill.llm.string_kernel import Landmarks, SubsequenceKernel
from gistmill.storage.workspace import materialize, work_scope

# Each round selects a document's most toxic sentence, plus one per ten sentences, up to the limit.
_SENTENCES_PER_CHOICE, _MAX_CHOSEN = 10, 3

_WORDS_PER_BATCH = 500
_N_MARGINS = 2
_CALIBRATION_COST = 10.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        docs_per_label: maximum number of training documents per label, sampled by hash.
        n_landmarks: number of landmark words. Half are those most associated with toxic documents,
            and half are the most frequent.
        n_rounds: number of rounds of sentence selection and SVM fitting.
        cost: penalty for margin violations relative to regularization (the SVM's C parameter).
    """

    docs_per_label: int = 3000
    n_landmarks: int = 512
    n_rounds: int = 3
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark weights, the SVM bias, and a calibration curve over document features."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float = 0.0
    curve: tuple[np.ndarray, float] | None = None

    def word_scores(self, words: pa.Array) -> pa.Array:
        scores = [
            batch @ self.weights
            for batch in _iter_similarity_batches(self.landmarks, words)
        ]
        return pa.array(np.concatenate([[], *scores]), pa.float32())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on `docs` joined to `labels` by `doc_id`, with `toxic` (0 or 1) as the target.

    Other label values and null ids are ignored, and an id with both labels is treated as toxic.
    Texts are deduplicated so that benign words in a repeated text are not learned as toxic. With no
    valid labels every score is 0.5; with only one class, scores are biased toward that class.
    """
    with work_scope():
        sample = materialize(
            _sample_training_docs(docs, labels, config.docs_per_label), "labelled-texts"
        )
        model = _initialize_model(sample, config)
        whitening = model.landmarks.whitening().astype(np.float32)
        negatives = np.empty((0, whitening.shape[1]), np.float32)
        for _ in range(config.n_rounds):
            positives, hard_negatives = (
                rows @ whitening
                for rows in _most_toxic_sentence_features(sample, model)
            )
            features = np.vstack([positives, negatives, hard_negatives])
            negatives = features[len(positives) :]
            weights, bias = fit_svm(
                features, np.arange(len(features)) < len(positives), config.cost
            )
            model = replace(model, weights=whitening @ weights, bias=bias)
        return replace(model, curve=_fit_calibration(sample, model))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the normalized `worst_sentence` of each `text`.

    Each score depends only on that row's text. Null text is treated as a single empty sentence.
    """
    score_sentences = _make_sentence_scorer(docs.sparkSession, model)
    coefficients, intercept = model.curve

    def score_texts(texts: pa.Array) -> list:
        sentences = score_sentences(texts)
        most_toxic = sentences.words.take(sentences.worst(1)[:, 0])
        return [
            sigmoid(sentences.measures() @ coefficients + intercept),
            pc.binary_join(most_toxic, " "),
        ]

    return extend(
        docs,
        apply_arrow_udf(score_texts, "score double, worst_sentence string", "text"),
    )


@dataclass(frozen=True)
class _ScoredSentences:
    """Per-sentence `words` and `margins` for a batch of texts, grouped into texts by `offsets`."""

    words: pa.ListArray
    margins: np.ndarray
    offsets: np.ndarray

    def worst(self, n: int) -> np.ndarray:
        """Return each text's top `n` sentence indices by margin, padded by repeating the last."""
        sizes = np.diff(self.offsets)
        order = np.lexsort([-self.margins, parent_indices(sizes)])
        return order[
            self.offsets[:-1, None] + np.minimum(np.arange(n), sizes[:, None] - 1)
        ]

    def measures(self) -> np.ndarray:
        """Return per-text features: top margins, soft count of toxic sentences, and length."""
        n_words = np.diff(self.words.offsets.to_numpy()[self.offsets])
        n_toxic = np.add.reduceat(sigmoid(4 * self.margins), self.offsets[:-1])
        top_margins = np.clip(self.margins[self.worst(_N_MARGINS)], -2, 2)
        return np.column_stack(
            [top_margins, np.log1p(n_toxic), np.log1p(n_words / 200)]
        )


def _make_sentence_scorer(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[pa.Array], _ScoredSentences]:
    get_cache = cache_per_worker(spark, lambda: WordCache(model.word_scores))

    def score_sentences(texts: pa.Array) -> _ScoredSentences:
        words, sentence_offsets, text_offsets = split_sentences(texts)
        scores = get_cache()(words.dictionary).to_numpy()[words.indices.to_numpy()]
        sums = np.bincount(
            parent_indices(np.diff(sentence_offsets)), scores, len(sentence_offsets) - 1
        )
        sentence_words = list_array(words.dictionary_decode(), sentence_offsets)
        return _ScoredSentences(sentence_words, sums + model.bias, text_offsets)

    return score_sentences


def _iter_similarity_batches(
    landmarks: Landmarks, words: pa.Array
) -> Iterator[np.ndarray]:
    for start in range(0, len(words), _WORDS_PER_BATCH):
        yield landmarks.similarities(
            words[start : start + _WORDS_PER_BATCH].to_pylist()
        )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, docs_per_label: int
) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    positives, negatives = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(docs_per_label)
        for label in (True, False)
    )
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(positives.union(negatives)), "doc_id"
    )
    # Exact duplicates and most near-duplicates have the same minimum shingle hash.
    min_hash = F.array_min(ngram_hashes(F.split("text", " "), 5))
    clusters = labelled.groupBy(
        "toxic", F.coalesce(min_hash, F.xxhash64("text")).alias("family")
    )
    deduplicated = clusters.agg(F.max("text").alias("text"))
    return deduplicated.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def _initialize_model(sample: DataFrame, config: TrainingConfig) -> ToxicityModel:
    """Select landmark words and weight each by its smoothed association with toxic documents."""

    def extract_words(texts: pa.Array) -> list[pa.Array]:
        words, sentence_offsets, text_offsets = split_sentences(texts)
        return [list_array(words.dictionary_decode(), sentence_offsets[text_offsets])]

    words = F.array_distinct(
        apply_arrow_udf(extract_words, "words array<string>", "text")["words"]
    )
    doc_words = sample.select("toxic", words.alias("words")).withColumn(
        "word", F.explode("words")
    )
    counts = doc_words.groupBy("word").agg(
        F.count("*").alias("n"), F.count_if("toxic").alias("n_toxic")
    )
    counts = materialize(counts.filter(F.col("word") != ""), "word-counts")
    toxic_prior = sample.agg((F.count_if("toxic") + 1) / (F.count("*") + 2)).first()[0]
    association = (F.col("n_toxic") - toxic_prior * F.col("n")) / (
        F.col("n") + 5 / toxic_prior
    )

    scored_words = counts.withColumn("lean", association)
    most_toxic = scored_words.orderBy(F.desc("lean"), "word").limit(
        config.n_landmarks // 2
    )
    most_frequent = scored_words.orderBy(F.desc("n"), "word").limit(
        config.n_landmarks // 2
    )
    landmark_scores = dict(
        sorted(most_toxic.union(most_frequent).select("word", "lean").collect())
    ) or {"": 0.0}
    weights = np.maximum(list(landmark_scores.values()), 0) ** 2
    return ToxicityModel(Landmarks(config.kernel, list(landmark_scores)), weights)


def _most_toxic_sentence_features(
    sample: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return landmark kernel features of the top-scoring sentences in toxic and non-toxic texts."""
    score_sentences = _make_sentence_scorer(sample.sparkSession, model)
    n_features = len(model.weights)

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        sentences = score_sentences(texts)
        n_selected = np.minimum(
            1 + np.diff(sentences.offsets) // _SENTENCES_PER_CHOICE, _MAX_CHOSEN
        )
        selected_idx = sentences.worst(_MAX_CHOSEN)[
            np.arange(_MAX_CHOSEN) < n_selected[:, None]
        ]
        words = sentences.words.take(selected_idx)
        sums = np.zeros((len(selected_idx), n_features), np.float32)
        sentence_idx = words.value_parent_indices()
        for batch in _iter_similarity_batches(model.landmarks, words.flatten()):
            unique_idx, starts = np.unique(
                sentence_idx[: len(batch)], return_index=True
            )
            sums[unique_idx] += np.add.reduceat(batch, starts)
            sentence_idx = sentence_idx[len(batch) :]
        return [list_array(sums.ravel(), n_features * sizes_to_offsets(n_selected))]

    similarities, is_toxic = _collect_labelled_features(
        sample, extract_features, n_features
    )
    return similarities[is_toxic], similarities[~is_toxic]


def _fit_calibration(
    sample: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, float]:
    score_sentences = _make_sentence_scorer(sample.sparkSession, model)

    def extract_features(texts: pa.Array) -> list[list]:
        return [score_sentences(texts).measures().tolist()]

    features, is_toxic = _collect_labelled_features(
        sample, extract_features, _N_MARGINS + 2
    )
    return fit_logistic(features.astype(float), is_toxic, _CALIBRATION_COST)


def _collect_labelled_features(
    sample: DataFrame, extract_features: Callable[[pa.Array], list], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the vectors from `extract_features` to the driver, each with its document's label."""
    features = apply_arrow_udf(extract_features, "rows array<float>", "text")["rows"]
    table = sample.select("family", "toxic", features.alias("rows")).toArrow()
    table = table.sort_by([("family", "ascending"), ("toxic", "ascending")])
    values, offsets = flatten_values(table["rows"].combine_chunks())
    return values.reshape(-1, n_features), table["toxic"].to_numpy().repeat(
        np.diff(offsets) // n_features
    )
