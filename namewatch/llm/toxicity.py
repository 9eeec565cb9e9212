"""Toxic passage detection using maximal-scoring segments of per-word log-odds.

Each word is scored by its log-odds of occurring in toxic versus clean documents, under a Dirichlet prior. Neutral
words score slightly below zero, so a passage ends where toxic words become sparse, and a short toxic passage is
not diluted by a long clean text. A passage is significant if clean texts of the same length rarely contain one
scoring as high. This extreme-value distribution and the probability calibration are fitted on out-of-fold scores.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from namewatch.functions.numbers import total
from namewatch.llm.batches import (
    limit_arrow_batch_size,
    map_batches,
    lengths_to_offsets,
    apply_batch_udf,
)
from namewatch.llm.documents import wrap_rows, valid_utf8_text
from namewatch.llm.segments import (
    NullDistribution,
    Segment,
    fit_null_distribution,
    find_maximal_segments,
)
from namewatch.plans.lineage import materialize, temporary_results

# Documents scoring at or above this threshold are predicted toxic.
TOXICITY_THRESHOLD = 0.7
# Maximum E-value of a significant passage: the expected number scoring as high in a clean text of the same length.
SIGNIFICANCE = 0.05

# Prefix lengths used as stems. A word's score is the maximum log-odds over the word itself and its stems.
_STEM_LENGTHS = (7, 5, 3)
# Minimum log-likelihood ratio (against the null hypothesis) and log-odds for a term to enter the lexicon.
_MIN_EVIDENCE = 11.0
_MIN_LOG_ODDS = 3.0
# Upper bound on the score of out-of-vocabulary words.
_BACKGROUND_LOG_ODDS = -1e-3
_FOLDS = 5
_NO_FOLD = -1

_PASSAGE_ARROW_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "log_odds": pa.float64(),
        "expected": pa.float64(),
    }
)
_OUT_OF_FOLD_SCHEMA = "toxic boolean, weight double, length bigint, best double"
_SCORE_SCHEMA = "score double, passages array<struct<first_word bigint, n_words bigint, log_odds double, expected double>>"


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts and return (per-text word offsets, per-word vocabulary indices, vocabulary).

    Texts are split on whitespace. Words are lowercased and stripped of leading and trailing punctuation.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocab = pc.utf8_lower(encoded.dictionary)
    needs_trim = pc.invert(pc.utf8_is_alnum(vocab))
    trimmed = pc.replace_substring_regex(
        vocab.filter(needs_trim), r"^[^\pL\pN\pM]+|[^\pL\pN\pM]+$", ""
    )
    return (
        lengths_to_offsets(tokens.value_lengths()),
        encoded.indices.to_numpy(),
        pc.replace_with_mask(vocab, needs_trim, trimmed),
    )


class Lexicon:
    """Log-odds lookup for stems and whole words. Whole words are stored with a trailing space."""

    def __init__(self, log_odds: Mapping[str, float], background: float):
        self.terms = pa.array(list(log_odds), pa.string())
        self.log_odds = pa.array(log_odds.values(), pa.float64())
        self.background = background

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the word count and maximal-scoring segments of each text."""
        offsets, word_indices, vocab = _tokenize(texts)
        forms = [pc.binary_join_element_wise(vocab, "", " ")]
        forms += [pc.utf8_slice_codeunits(vocab, 0, length) for length in _STEM_LENGTHS]
        vocab_scores = pc.max_element_wise(
            *(self.log_odds.take(pc.index_in(form, self.terms)) for form in forms)
        )
        scores = vocab_scores.fill_null(self.background).to_numpy()[word_indices]
        for start, end in pairwise(offsets.tolist()):
            positive_indices = np.flatnonzero(scores[start:end] > 0).tolist()
            prefix_sums = (
                np.append(0, scores[start:end].cumsum()) if positive_indices else None
            )
            yield end - start, find_maximal_segments(
                Segment(i, i + 1, prefix_sums[i], prefix_sums[i + 1])
                for i in positive_indices
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null score distribution on clean texts, and a logistic regression of toxicity on surprisal."""

    lexicon: Lexicon
    chance: NullDistribution
    slope: float
    intercept: float

    def judge(self, texts: pa.Array) -> pa.Array:
        """Score each text as the probability that its top passage, or any other significant passage, is toxic."""
        scores, passages = [], []
        for length, segments in self.lexicon.scan(texts):
            surprisals = [
                self.chance.surprise(segment.score, length) for segment in segments
            ]
            significant = [
                pair
                for pair in zip(segments, surprisals)
                if pair[1] >= -log(SIGNIFICANCE)
            ]
            selected = [surprisal for _, surprisal in significant] or [
                max([self.chance.surprise(0, length), *surprisals])
            ]
            log_prob_clean = -np.logaddexp(
                0,
                self.slope * _cap_surprisal(np.array(selected), bool(segments))
                + self.intercept,
            ).sum()
            scores.append(-np.expm1(log_prob_clean))
            passages.append(
                [
                    (s.start, s.end - s.start, s.score, np.exp(-surprisal))
                    for s, surprisal in significant
                ]
            )
        columns = {
            "score": pa.array(scores, pa.float64()),
            "passages": pa.array(passages, pa.list_(_PASSAGE_ARROW_TYPE)),
        }
        return pa.record_batch(columns).to_struct_array()


def _cap_surprisal(surprisal: np.ndarray, has_segment: np.ndarray | bool) -> np.ndarray:
    """Cap surprisal at zero for texts with no segments, regardless of text length."""
    return np.where(has_segment, surprisal, np.minimum(surprisal, 0))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score, predicted, passages), scoring each row's full text independently without a shuffle.

    `passages` lists significant passages as (first_word, n_words, log_odds, expected), using zero-based positions
    of whitespace-delimited words. Null and empty texts get the same low score as a text with no toxic words. Null
    ids and duplicate rows are scored normally, other columns are ignored, and empty input returns an empty result.
    """
    scored = limit_arrow_batch_size(docs).select(
        "doc_id", _score_column(model).alias("judged")
    )
    predicted = (F.col("judged.score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", "judged.score", predicted.alias("predicted"), "judged.passages"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `score_documents` predicts to be toxic, preserving all columns."""
    scored = wrap_rows(limit_arrow_batch_size(docs), judged=_score_column(model))
    return scored.filter(F.col("judged.score") < TOXICITY_THRESHOLD).select("row.*")


def _score_column(model: ToxicityModel) -> Column:
    return apply_batch_udf(model.judge, valid_utf8_text(), _SCORE_SCHEMA)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labeled 0 or 1 in `labels` (doc_id, toxic).

    At most `examples_per_class` ids per class are sampled by hash, and the lexicon keeps the top `max_terms` terms
    by evidence. These limits bound the data that is broadcast and collected. Null ids and labels are ignored, and
    ids with conflicting labels count as toxic. If either class has no examples, the model predicts nothing as toxic.
    """
    with temporary_results(docs.sparkSession):
        examples = materialize(
            _sample_training_examples(
                limit_arrow_batch_size(docs), labels, examples_per_class
            )
        )
        lexicons = _fit_fold_lexicons(examples, max_terms)
        oof_scores = map_batches(
            examples, partial(_score_out_of_fold, lexicons), _OUT_OF_FOLD_SCHEMA
        ).toArrow()
    is_toxic, weights, lengths, max_scores = (
        column.to_numpy() for column in oof_scores.sort_by("best").columns
    )
    null_dist = fit_null_distribution(max_scores[~is_toxic], lengths[~is_toxic])
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(lexicons[_NO_FOLD], null_dist, 0.0, log(SIGNIFICANCE))
    coefficients = _fit_logistic_regression(
        _cap_surprisal(null_dist.surprise(max_scores, lengths), max_scores > 0),
        is_toxic,
        weights,
    )
    return ToxicityModel(lexicons[_NO_FOLD], null_dist, *coefficients)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample (text, toxic, fold, weight) rows, weighted by inverse sampling rate. Identical texts share a fold."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    toxic, clean = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        .withColumn(
            "weight", F.lit(max(class_counts.get(label, 0) / examples_per_class, 1.0))
        )
        for label in (True, False)
    )
    sampled = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    deduplicated = sampled.groupBy("doc_id", "toxic", "weight").agg(
        F.max("text").alias("text")
    )
    return deduplicated.withColumn(
        "fold", F.pmod(F.xxhash64("text"), _FOLDS).cast("int")
    ).drop("doc_id")


def _fit_fold_lexicons(examples: DataFrame, max_terms: int) -> dict[int, Lexicon]:
    """Fit one lexicon per held-out fold, plus one on all examples under the key `_NO_FOLD`.

    Word occurrences are deduplicated within each class by their previous and next word. Duplicates, near-duplicates
    and shared passages therefore count once, so rare words in a heavily duplicated document are not learned as toxic.
    """

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        offsets, word_indices, vocab = _tokenize(texts)
        return pa.ListArray.from_arrays(offsets, vocab.take(word_indices))

    position = F.col("place")
    occurrences = (
        examples.select(
            "toxic",
            "fold",
            apply_batch_udf(tokenize_batch, F.col("text"), "array<string>").alias(
                "words"
            ),
        )
        .select("*", F.posexplode("words").alias("place", "word"))
        .groupBy(
            "word",
            "toxic",
            F.hash(F.get("words", position - 1), F.get("words", position + 1)),
        )
        .agg(F.min("fold").alias("fold"))
    )
    # Count occurrences per word and class, holding out each fold in turn.
    folds = range(_NO_FOLD, _FOLDS)
    count_exprs = {
        f"{name}_{fold}": F.count_if(
            (F.col("toxic") == is_toxic) & (F.col("fold") != fold)
        )
        for fold in folds
        for name, is_toxic in (("toxic", True), ("clean", False))
    }
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            *(count.alias(name) for name, count in count_exprs.items())
        )
    )
    totals = word_counts.agg(
        *((total(name) + 1).alias(name) for name in count_exprs)
    ).first()

    def compute_fold_statistics(fold: int) -> Column:
        toxic_col = f"toxic_{fold}"
        clean_col = f"clean_{fold}"
        # Exclude a stem's most frequent word from its toxic count, or "work" would inherit the score of "worthless".
        toxic_count = F.sum(toxic_col) - F.when(
            F.col("term").endswith(" "), 0
        ).otherwise(F.max(toxic_col))
        return _term_statistics(
            fold, toxic_count, totals[toxic_col], F.sum(clean_col), totals[clean_col]
        )

    stems = (
        F.when(F.length("word") >= length, F.left("word", F.lit(length)))
        for length in _STEM_LENGTHS
    )
    scored_terms = (
        word_counts.withColumn(
            "term", F.explode(F.array(F.concat("word", F.lit(" ")), *stems))
        )
        .filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.array(*map(compute_fold_statistics, folds)).alias("views"))
        .select("term", F.inline_outer("views"))
        .filter(
            (F.col("log_odds") >= _MIN_LOG_ODDS) & (F.col("evidence") >= _MIN_EVIDENCE)
        )
    )
    rows = (
        scored_terms.orderBy(F.desc("evidence"), "term", "fold")
        .limit(max_terms * len(folds))
        .collect()
    )
    return {
        fold: _build_lexicon([row for row in rows if row.fold == fold][:max_terms])
        for fold in folds
    }


def _term_statistics(
    fold: int,
    toxic_count: Column,
    toxic_total: int,
    clean_count: Column,
    clean_total: int,
) -> Column:
    """Compute a term's log-odds, evidence and rate. The Dirichlet prior adds one pseudocount, split by class size."""
    toxic_prior = toxic_total / (toxic_total + clean_total)
    log_odds = F.log(
        (toxic_count + toxic_prior)
        / toxic_prior
        * (1 - toxic_prior)
        / (clean_count + 1 - toxic_prior)
    )
    evidence = sum(
        F.when(
            count > 0, count * F.log(count / (toxic_count + clean_count) / prior)
        ).otherwise(0)
        for count, prior in ((toxic_count, toxic_prior), (clean_count, 1 - toxic_prior))
    )
    return F.struct(
        F.lit(fold).alias("fold"),
        log_odds.alias("log_odds"),
        evidence.alias("evidence"),
        (toxic_count / toxic_total).alias("rate"),
    )


def _build_lexicon(terms: list[Row]) -> Lexicon:
    """Build a lexicon, deriving the background score from the probability mass of unscored words in toxic texts."""
    remaining_mass = 1 - sum(row.rate for row in terms if row.term.endswith(" "))
    return Lexicon(
        {row.term: row.log_odds for row in terms},
        min(log(remaining_mass), _BACKGROUND_LOG_ODDS),
    )


def _score_out_of_fold(
    lexicons: Mapping[int, Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each example using the lexicon fitted without its fold."""
    for batch in batches:
        for fold in batch["fold"].unique():
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            lengths, segments_per_text = zip(
                *lexicons[fold.as_py()].scan(held_out["text"])
            )
            max_scores = [
                max((segment.score for segment in segments), default=0.0)
                for segments in segments_per_text
            ]
            yield pa.record_batch(
                {
                    "toxic": held_out["toxic"],
                    "weight": held_out["weight"],
                    "length": lengths,
                    "best": max_scores,
                }
            )


def _fit_logistic_regression(
    surprisal: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression using Newton's method with a bounded step size and return (slope, intercept).

    The prior treats surprisal as log-odds, with even odds at `SIGNIFICANCE`. This regularization keeps the
    coefficients finite when the classes are perfectly separable.
    """
    features = np.column_stack([surprisal, np.ones(len(surprisal))])
    coefficients = prior = np.array([1.0, log(SIGNIFICANCE)])
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (weights * (is_toxic - probs)) - (coefficients - prior)
        step = np.linalg.solve(
            features.T * (weights * probs * (1 - probs)) @ features + np.eye(2),
            gradient,
        )
        coefficients = coefficients + step / max(4 * np.abs(step).max(), 1)
    return max(float(coefficients[0]), 0.0), float(coefficients[1])
