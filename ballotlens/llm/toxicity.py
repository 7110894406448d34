"""Multi-label toxicity classification with a chain of linear classifiers.

Terms are words and their four- to seven-byte prefixes, which act as language-independent stems. Spark counts
them in a bounded sample of labelled documents and selects those associated with toxicity. The chain is fitted
on the sample's counts of the selected terms only. Scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    inline,
    lit,
    log,
    pmod,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from ballotlens.functions.hashing import seeded_hash
from ballotlens.llm.classifier_chain import FeatureMatrix, fit_chain, predict_chain
from ballotlens.llm.frames import valid_utf8_text, materialize
from ballotlens.llm.words import (
    Words,
    fold_unicode,
    lengths_to_offsets,
    slice_bounds,
    text_slices,
)

STEM_BYTES = (4, 5, 6, 7)
TYPICAL_WORDS = 256
# A term is selected if it is this many times as frequent in toxic documents and passes a G-test at the 0.1% level.
MIN_LIFT = 4
MIN_G_STATISTIC = 10.83

# Keywords used to derive category labels for documents that are labelled only as toxic.
CATEGORY_CUES = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "degradation": (
        "disgusting",
        "filth",
        "garbage",
        "parasite",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain.

    The last category is the overall toxicity label, and ``held_out_f1`` is its out-of-fold F1 score.
    """

    categories: tuple[str, ...]
    terms: np.ndarray
    links: list[np.ndarray]
    held_out_f1: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a texts-by-categories probability matrix, all zeros if there were no toxic training examples."""
        if not self.links or not len(texts):
            return np.zeros((len(texts), len(self.categories)))
        return np.vstack(
            [
                predict_chain(
                    self.links, _build_feature_matrix(texts[row_slice], self.terms)
                )
                for row_slice in slice_bounds(texts)
            ]
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, Sequence[str]] | None = None,
    max_rows: int = 30_000,
    max_terms: int = 20_000,
    n_folds: int = 5,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the chain on a random sample of at most ``max_rows`` labelled documents and ``max_terms`` terms.

    ``categories`` are 0/1 columns of ``labels`` in chain order, with the overall label last. ``cues`` prepends
    keyword-based categories, which are positive if the overall label is 1 and the text contains one of the keywords.
    Label rows with a null id or overall label are ignored, other null labels count as 0, and conflicts resolve to 1.
    Duplicate ids use the lexicographically greatest text. With no toxic examples, the model flags nothing.
    """
    cues = cues or {}
    sample_df = _sample_labelled_documents(
        documents, labels, categories, max_rows, seed, id_col, text_col
    )
    is_toxic = element_at("flags", -1)
    keyword_flags = [
        is_toxic
        & col("text").rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, keywords))})\b")
        for keywords in cues.values()
    ]
    # Assign duplicate texts to the same fold to prevent leakage between training and validation.
    fold = pmod(seeded_hash("toxicity fold", seed, col("text")), lit(n_folds))
    sample_df = materialize(
        sample_df.select(
            "text",
            concat(F.array(*keyword_flags), "flags").alias("flags"),
            fold.alias("fold"),
        )
    )

    category_names = (*cues, *categories)
    terms, scales = _select_predictive_terms(sample_df, n_folds, max_terms)
    features, flags, fold_ids = _collect_training_matrix(
        sample_df, terms, len(category_names)
    )
    if not flags.any():
        return ToxicityModel(category_names, terms, [], 0.0)
    chain_weights, oof_probabilities = fit_chain(
        features, flags.astype(float), fold_ids, scales
    )
    y_pred = oof_probabilities[:, -1] > 0.5
    y_true = flags[:, -1]
    return ToxicityModel(
        category_names,
        terms,
        chain_weights,
        float(2 * (y_pred & y_true).sum() / max(y_pred.sum() + y_true.sum(), 1)),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, a ``p_<category>`` probability per category, and a ``toxic`` flag.

    A row is toxic if the last category's probability exceeds ``threshold``. Texts are not truncated, and nulls are
    treated as empty. Ids are passed through without deduplication. Other columns are ignored, and empty input
    produces empty output.
    """
    probabilities = _predict_probabilities(model, text_col)
    return documents.select(col(id_col).alias("id"), probabilities.alias("p")).select(
        col("id").alias(id_col),
        *(col("p")[name].alias(f"p_{name}") for name in model.categories),
        (col("p")[model.categories[-1]] > threshold).alias("toxic"),
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` would flag as toxic, leaving all columns unchanged."""
    return documents.where(
        _predict_probabilities(model, text_col)[model.categories[-1]] <= threshold
    )


def _predict_probabilities(model: ToxicityModel, text_col: str) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(model.probabilities(texts).T), model.categories
        )

    return_type = StructType(
        [StructField(name, DoubleType()) for name in model.categories]
    )
    return arrow_udf(predict, return_type)(valid_utf8_text(text_col))


def _sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    seed: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``(id, text, flags)``, by id so that only sampled texts are shuffled."""
    texts_df = documents.select(
        col(id_col).alias("id"), valid_utf8_text(text_col).alias("text")
    )
    flags = F.array(
        *(coalesce(F.max(col(name).cast("boolean")), lit(False)) for name in categories)
    )
    labels_by_id = labels.where(col(categories[-1]).isNotNull()).groupBy(
        col(id_col).alias("id")
    )
    matched_df = labels_by_id.agg(flags.alias("flags")).join(texts_df, "id", "semi")
    sampled_df = materialize(
        matched_df.orderBy(seeded_hash("toxicity sample", seed, col("id")), "id").limit(
            max_rows
        )
    )
    return (
        texts_df.join(broadcast(sampled_df), "id")
        .groupBy("id", "flags")
        .agg(F.max("text").alias("text"))
    )


def _extract_terms(words: Words) -> tuple[np.ndarray, pa.Array]:
    """Return the document index and term hash of every term occurrence."""
    doc_indices = words.owners()
    stems = [words.stem_hashes(size) for size in STEM_BYTES]
    hashes = np.concatenate(
        [words.hashes(), *(stem_hashes for _, stem_hashes in stems)]
    )
    return np.concatenate(
        [doc_indices, *(doc_indices[word_indices] for word_indices, _ in stems)]
    ), pa.array(hashes.view(np.int64))


def _build_feature_matrix(texts: pa.Array, terms: np.ndarray) -> FeatureMatrix:
    """Build a matrix of log-scaled term counts, a text length feature and an intercept.

    The length feature compensates for chance matches in long texts.
    """
    words = Words(fold_unicode(texts))
    doc_indices, hashes = _extract_terms(words)
    term_indices = (
        pc.index_in(hashes, pa.array(terms, pa.int64())).fill_null(-1).to_numpy()
    )
    doc_term_keys, counts = np.unique(
        doc_indices[term_indices >= 0] << 32 | term_indices[term_indices >= 0],
        return_counts=True,
    )
    dense = np.column_stack(
        [np.sqrt(words.counts / TYPICAL_WORDS), np.ones(len(texts))]
    )
    return FeatureMatrix(
        *np.divmod(doc_term_keys, 1 << 32), np.log1p(counts), len(terms), dense
    )


def _select_predictive_terms(
    sample_df: DataFrame, n_folds: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return terms associated with toxicity and their log ratios, with each fold held out and then on all folds."""
    strata = [
        f"{label}_{fold}" for fold in range(n_folds) for label in ("clean", "toxic")
    ]

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            doc_indices, hashes = _extract_terms(Words(fold_unicode(batch["text"])))
            encoded = hashes.dictionary_encode()
            doc_term_keys = np.sort(doc_indices << 32 | encoded.indices.to_numpy())
            row_indices, term_indices = np.divmod(
                doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0], 1 << 32
            )
            doc_frequencies = np.zeros((len(strata), len(encoded.dictionary)), np.int32)
            np.add.at(
                doc_frequencies,
                (batch["cell"].to_numpy()[row_indices], term_indices),
                np.int32(1),
            )
            yield pa.record_batch(
                [encoded.dictionary, *doc_frequencies], names=["term", *strata]
            )

    stratified_df = sample_df.select(
        "text",
        (2 * col("fold") + array_contains("flags", True).cast("int")).alias("cell"),
    )
    stratum_sizes = {
        strata[index]: n_rows
        for index, n_rows in stratified_df.groupBy("cell").count().collect()
    }
    partial_counts_df = stratified_df.mapInArrow(
        count_doc_frequencies,
        ", ".join(["term long", *(f"{stratum} int" for stratum in strata)]),
    )
    totals_df = partial_counts_df.groupBy("term").agg(
        *(F.sum(stratum).alias(stratum) for stratum in strata)
    )

    def count_excluding_fold(held_out_fold: int) -> Column:
        fields = [lit(held_out_fold).alias("left_out")]
        for label in ("clean", "toxic"):
            train_strata = [
                f"{label}_{fold}" for fold in range(n_folds) if fold != held_out_fold
            ]
            n_rows = sum(stratum_sizes.get(stratum, 0) for stratum in train_strata)
            fields += [
                sum(map(col, train_strata)).alias(label),
                lit(n_rows + 1.0).alias(f"{label}_rows"),
            ]
        return struct(*fields)

    clean, toxic, clean_rows, toxic_rows = map(
        col, ("clean", "toxic", "clean_rows", "toxic_rows")
    )
    pooled_rate = (clean + toxic) / (clean_rows + toxic_rows)
    g_statistic = 2 * (
        toxic * log(toxic / toxic_rows / pooled_rate)
        + zeroifnull(clean * log(clean / clean_rows / pooled_rate))
    )
    log_ratio = log((toxic + 0.5) / toxic_rows / ((clean + 0.5) / clean_rows))
    fold_counts_df = totals_df.select(
        "term", inline(F.array(*map(count_excluding_fold, range(n_folds + 1))))
    )
    scored_df = fold_counts_df.withColumn(
        "g", when(toxic / toxic_rows > MIN_LIFT * clean / clean_rows, g_statistic)
    )
    rank = row_number().over(Window.partitionBy("left_out").orderBy(desc("g"), "term"))
    ranked_df = scored_df.where(col("g") >= MIN_G_STATISTIC).select(
        "left_out", "term", log_ratio.alias("ratio"), rank.alias("rank")
    )
    top_terms = ranked_df.where(col("rank") <= max_terms).toArrow()

    terms, term_indices = np.unique(top_terms["term"].to_numpy(), return_inverse=True)
    scales = np.zeros((n_folds + 1, len(terms)))
    scales[top_terms["left_out"].to_numpy(), term_indices] = (
        top_terms["ratio"].to_numpy() / MIN_LIFT
    )
    return terms, scales


def _collect_training_matrix(
    sample_df: DataFrame, terms: np.ndarray, n_categories: int
) -> tuple[FeatureMatrix, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels and fold ids to the driver."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features = _build_feature_matrix(batch["text"], terms)
            offsets = lengths_to_offsets(
                np.bincount(features.rows, minlength=len(batch))
            ).astype(np.int32)
            sparse = [
                pa.ListArray.from_arrays(offsets, array)
                for array in (features.columns, features.values)
            ]
            columns = [
                *sparse,
                pa.array(list(features.dense)),
                batch["flags"],
                batch["fold"],
            ]
            yield pa.record_batch(
                columns, names=["columns", "values", "dense", "flags", "fold"]
            )

    schema = "columns array<long>, values array<double>, dense array<double>, flags array<boolean>, fold long"
    table = sample_df.mapInArrow(featurize, schema).toArrow()
    columns, values, dense, flags = (
        pc.list_flatten(column).to_numpy() for column in table.columns[:4]
    )
    doc_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    features = FeatureMatrix(
        doc_indices, columns, values, len(terms), dense.reshape(-1, 2)
    )
    return features, flags.reshape(-1, n_categories), table["fold"].to_numpy()
