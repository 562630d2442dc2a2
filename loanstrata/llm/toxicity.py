"""Multi-label toxicity classification with a chain of linear models.

Each model takes a document's words and the probabilities predicted by earlier models as features (Read et al.,
"Classifier Chains for Multi-label Classification", 2011). Training uses out-of-fold probabilities, so later
models learn how reliable they are on unseen text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from loanstrata.llm.logistic import SparseRows, fit_logistic, sigmoid
from loanstrata.llm.rows import column, pack_columns, unpack_columns, sanitize_text
from loanstrata.llm.words import (
    Sequences,
    chunk_slices,
    iter_chunks,
    hash_words,
    flat_map_normalized_words,
)
from loanstrata.sources.files import StoragePath
from loanstrata.sources.scratch import materialize, scratch_scope

# Each word yields two terms: the full word, and a prefix stem shared with its inflections and compounds.
_STEM_LETTERS = 5
_TERMS_PER_WORD = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a classifier chain.

    Training uses at most ``max_rows`` labelled documents, sampled with ``seed`` and split into ``folds`` folds. Each
    category selects at most ``max_terms`` overrepresented terms with a chi-squared of at least ``min_evidence``.
    Only the counts of those terms in the sample are collected. ``penalty`` is the L2 regularization strength.
    """

    max_rows: int = 30_000
    max_terms: int = 2_000
    min_evidence: float = 10.83
    folds: int = 5
    penalty: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, with ``weights`` for the ``terms``, the intercept and earlier models' outputs."""

    categories: list[str]
    terms: np.ndarray
    weights: list[np.ndarray]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each category, one row per text. Texts without words score 0."""
        words = flat_map_normalized_words(texts, _extract_terms)
        features = _build_features(words, self.terms)
        chain_features = np.ones((len(texts), 1))
        for weights in self.weights:
            chain_features = np.column_stack(
                [
                    chain_features,
                    sigmoid(features.widened(chain_features).times(weights)),
                ]
            )
        return chain_features[:, 1:] * (words.lengths > 0)[:, None]


def save_chain(spark: SparkSession, chain: ClassifierChain, path: str) -> None:
    """Save a classifier chain to a new JSON file."""
    weights = [model.tolist() for model in chain.weights]
    StoragePath(spark, path).write_json(
        [chain.categories, chain.terms.tolist(), weights]
    )


def load_chain(spark: SparkSession, path: str) -> ClassifierChain:
    """Load a classifier chain saved by :func:`save_chain`."""
    categories, terms, weights = StoragePath(spark, path).read_json()
    return ClassifierChain(
        categories, np.array(terms, np.int64), [np.array(model) for model in weights]
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, text_column: str = "text"
) -> DataFrame:
    """Add ``scores``, a struct with the probability of each category in the chain.

    Each row is scored independently on its full text, with no shuffle, so null ids and duplicate rows are allowed.
    A text that is null, empty or has no words scores 0.
    """

    @arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [chain.predict(texts[chunk]) for chunk in chunk_slices(texts)]
        )
        return Sequences(
            scores.ravel(), np.arange(len(texts) + 1) * len(chain.categories)
        ).to_arrow()

    scores = (
        col("scores")[index].alias(name) for index, name in enumerate(chain.categories)
    )
    return unpack_columns(
        pack_columns(docs, scores=predict(sanitize_text(text_column))),
        scores=struct(*scores),
    )


def is_rejected(categories: Sequence[str], threshold: float = 0.5) -> Column:
    """Return whether a row's ``scores`` meet or exceed the threshold in any of the categories."""
    return (
        array_max(F.array(*(col("scores")[name] for name in categories))) >= threshold
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str] | None = None,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold`` in all ``categories``, by default those of the chain."""
    scored = score_toxicity(pack_columns(docs, text=column(text_column)), chain)
    return unpack_columns(
        scored.where(~is_rejected(categories or chain.categories, threshold))
    )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain in ``categories`` order. ``labels`` has an id column and a 0/1 column per category.

    A null label excludes a document from that category's model only. Rows with a null id are ignored. Duplicate
    ids use their maximum label and maximum text. A category with no positive examples is never predicted.
    """
    label_aggs = [
        F.max((column(name).cast("double") >= 0.5).cast("double"))
        for name in categories
    ]
    labelled = labels.groupBy(column(id_column).alias("id")).agg(
        F.array(*label_aggs).alias("labels")
    )
    sample_key = xxhash64(lit(config.seed), "id")
    texts = docs.select(
        column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sampled_labels = (
        labelled.join(texts.select("id").distinct(), "id")
        .orderBy(sample_key, "id")
        .limit(config.max_rows)
    )
    with scratch_scope(docs.sparkSession):
        sampled_docs = texts.join(broadcast(materialize(sampled_labels)), "id")
        sample = materialize(
            sampled_docs.groupBy(sample_key.alias("lot"), "labels").agg(
                F.max("text").alias("text")
            )
        )
        label_table = sample.select("lot", "labels").toArrow().sort_by("lot")
        sample_keys = label_table["lot"].to_numpy()
        label_matrix = np.array(label_table["labels"].to_pylist(), float).reshape(
            len(sample_keys), len(categories)
        )
        terms = _select_informative_terms(sample, label_matrix, config)
        features = _collect_sample_features(sample, sample_keys, terms)

    fold_ids = sample_keys % config.folds
    chain_features = np.ones((len(sample_keys), 1))
    weights = []
    for targets in label_matrix.T:
        weights.append(_fit_model(features, chain_features, targets, config))
        if len(weights) < len(categories):
            chain_features = np.column_stack(
                [
                    chain_features,
                    _predict_out_of_fold(
                        features, chain_features, targets, fold_ids, config
                    ),
                ]
            )
    return ClassifierChain(list(categories), terms, weights)


def _predict_out_of_fold(
    features: SparseRows,
    chain_features: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Predict each document's probability with a model fitted on the other folds."""
    inputs = features.widened(chain_features)
    probabilities = np.zeros(len(labels))
    for is_held_out in (fold_ids == fold for fold in range(config.folds)):
        weights = _fit_model(
            features, chain_features, np.where(is_held_out, np.nan, labels), config
        )
        probabilities[is_held_out] = sigmoid(inputs.times(weights))[is_held_out]
    return probabilities


def _fit_model(
    features: SparseRows,
    chain_features: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit one logistic regression model to the rows whose label is not NaN.

    Terms are scaled by their log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012), so that a rare but
    predictive word can get a large weight from few examples.
    """
    is_labelled = ~np.isnan(labels)
    features = features.where(is_labelled)
    chain_features = chain_features[is_labelled]
    labels = labels[is_labelled]
    num_positives = labels.sum()
    if not num_positives:
        return np.concatenate(
            [
                np.zeros(features.shape[1]),
                [-100.0],
                np.zeros(chain_features.shape[1] - 1),
            ]
        )
    presence = features._replace(values=np.ones(len(features.values)))
    doc_freq = presence.transposed_times(np.ones(len(labels)))
    pos_freq = presence.transposed_times(labels)
    base_rate = (num_positives + 0.5) / (len(labels) + 1)
    log_ratios = np.log(
        (pos_freq / base_rate + 1) / ((doc_freq - pos_freq) / (1 - base_rate) + 1)
    )
    scales = np.where(
        _signed_chi_squared(pos_freq, doc_freq, num_positives, len(labels))
        >= config.min_evidence,
        log_ratios,
        0,
    )
    weights = fit_logistic(
        features.scaled(scales).widened(chain_features), labels, config.penalty
    )
    return weights * np.concatenate([scales, np.ones(chain_features.shape[1])])


def _signed_chi_squared(
    pos_freq: np.ndarray | Column,
    doc_freq: np.ndarray | Column,
    num_positives: float,
    num_rows: float,
):
    """Compute the Yates-corrected chi-squared for a term in ``doc_freq`` rows, of which ``pos_freq`` are positive.

    The result is negative if the term is no more frequent in positive rows than it is overall.
    """
    deviation = pos_freq * num_rows - doc_freq * num_positives - num_rows / 2
    denominator = (
        doc_freq * (num_rows - doc_freq) * (num_positives * (num_rows - num_positives))
        + 1
    )
    return num_rows * deviation * (deviation**2) ** 0.5 / denominator


def _extract_terms(words: pa.Array) -> Sequences:
    word_hashes = hash_words(words)
    stem_hashes = hash_words(pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS))
    terms = (
        np.column_stack([word_hashes.values, ~stem_hashes.values])
        .ravel()
        .view(np.int64)
    )
    return Sequences(terms, word_hashes.bounds * _TERMS_PER_WORD)


def _build_features(words: Sequences, terms: np.ndarray) -> SparseRows:
    """Build a document-term matrix: the square root of each count, divided by the fourth root of the text length."""
    term_indices = (
        pc.index_in(words.values, value_set=pa.array(terms)).fill_null(-1).to_numpy()
    )
    matches = np.flatnonzero(term_indices >= 0)
    flat_indices, counts = np.unique(
        words.owners(matches) * len(terms) + term_indices[matches], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, max(len(terms), 1))
    values = np.sqrt(counts) / (words.lengths[rows] / _TERMS_PER_WORD) ** 0.25
    return SparseRows(rows, columns, values, (len(words.lengths), len(terms)))


def _select_informative_terms(
    sample: DataFrame, label_matrix: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Score the sample's terms by chi-squared on the cluster, and collect the top candidates for each category."""

    def extract_distinct_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            terms = [
                text.values.unique()
                for text in flat_map_normalized_words(
                    batch["text"], _extract_terms
                ).to_arrow()
            ]
            distinct_terms = pa.array(
                [values.to_numpy() for values in terms], pa.list_(pa.int64())
            )
            yield pa.record_batch({"labels": batch["labels"], "terms": distinct_terms})

    def compute_chi_squared(index: int, labels: np.ndarray) -> Column:
        label = col("labels")[index]
        return _signed_chi_squared(
            F.sum(label),
            count(label),
            float(np.nansum(labels)),
            float(np.isfinite(labels).sum()),
        )

    # Use a lower threshold here, since each fold's model repeats feature selection on its own rows.
    threshold = config.min_evidence / 2
    term_scores = materialize(
        sample.mapInArrow(
            extract_distinct_terms, "labels array<double>, terms array<bigint>"
        )
        .select("labels", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.array(
                *(
                    compute_chi_squared(*indexed_labels)
                    for indexed_labels in enumerate(label_matrix.T)
                )
            ).alias("evidence")
        )
        .where(array_max("evidence") >= threshold)
    )
    terms = set()
    for score in (col("evidence")[index] for index in range(label_matrix.shape[1])):
        top_terms = (
            term_scores.where(score >= threshold)
            .orderBy(score.desc(), "term")
            .limit(config.max_terms)
        )
        terms.update(row.term for row in top_terms.select("term").collect())
    return np.array(sorted(terms), np.int64)


def _collect_sample_features(
    sample: DataFrame, sample_keys: np.ndarray, terms: np.ndarray
) -> SparseRows:
    """Collect the sample's feature matrix to the driver, with rows in ``sample_keys`` order."""

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            rows, columns, values, _ = _build_features(
                flat_map_normalized_words(batch["text"], _extract_terms), terms
            )
            yield pa.record_batch(
                {"lot": batch["lot"].take(rows), "term": columns, "value": values}
            )

    entries = (
        sample.select("lot", "text")
        .mapInArrow(featurize_partition, "lot bigint, term bigint, value double")
        .toArrow()
    )
    entry_keys, columns, values = (array.to_numpy() for array in entries.columns)
    order = np.lexsort([columns, entry_keys])
    return SparseRows(
        np.searchsorted(sample_keys, entry_keys[order]),
        columns[order],
        values[order],
        (len(sample_keys), len(terms)),
    )
