"""Semi-supervised quality classification by co-training (Blum and Mitchell, 1998).

One classifier uses a document's *content* view: word and character features. The other uses only
its *page* view: source, language, declared size and line layout. In each round both score all
unlabelled documents, and each is refitted with the other's high-confidence pseudo-labels. Finally,
both are calibrated on held-out labels and combined.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log1p
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.llm.arrays import make_rowwise_udf
from tablefollow.llm.documents import document_identity, materialize, text_bytes
from tablefollow.llm.text_signals import measure

WORD_BUCKETS = 64
TAG_BUCKETS = 32
CALIBRATION_FOLDS = 4

_VIEW_DIMENSIONS = {"content": 9 + WORD_BUCKETS, "page": 7 + TAG_BUCKETS}
_OTHER_VIEW = {"content": "page", "page": "content"}


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model; the last weight is the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
    ) -> "Logistic":
        """Fit by Newton's method, with an L2 penalty to converge on separable or empty data."""
        design = np.column_stack([features, np.ones(len(features))])
        weights = np.zeros(design.shape[1])
        l2_penalty = 0.1
        for _ in range(50):
            probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
            gradient = (
                design.T @ (sample_weight * (probs - labels)) + l2_penalty * weights
            )
            hessian = (design.T * (sample_weight * probs * (1 - probs))) @ design
            step = np.linalg.solve(
                hessian + l2_penalty * np.eye(len(weights)), gradient
            )
            weights -= step / max(1, np.abs(step).max() / 4)
            if np.abs(step).max() < 1e-7:
                break
        return cls(weights)

    def odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        return features @ self.weights[:-1] + self.weights[-1]

    def odds_of(self, view: str) -> Column:
        """Apply :meth:`odds` to a view's feature array column."""

        @F.arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            return pa.array(self.odds(_to_feature_matrix(features, view)))

        return score(view)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Apply Platt scaling on held-out labels, or return ``self`` if either class is absent."""
        if len(np.unique(labels)) < 2:
            return self
        scale, shift = Logistic.fit(self.odds(features), _smooth_labels(labels)).weights
        return Logistic(
            np.append(scale * self.weights[:-1], scale * self.weights[-1] + shift)
        )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    tags: Sequence[str] = ("source", "lang"),
    rounds: int = 3,
    confidence: float = 0.9,
    max_labelled: int = 20_000,
    pseudo_labels_per_round: int = 2_000,
) -> DataFrame:
    """Co-train on ``labels(doc_id, quality)``, where quality is 0 or 1, and score all documents.

    ``docs`` has ``doc_id``, ``text``, ``n_chars`` and the categorical columns named by ``tags``;
    other columns are ignored. Each output row has ``doc_id``, the probabilities ``content_score``,
    ``page_score`` and ``score``, and ``kept``. The classifiers are fitted on hash-based samples: at
    most ``max_labelled`` labelled rows, a quarter of them held out for calibration, plus another
    ``pseudo_labels_per_round`` pseudo-labels per view in each round.

    Texts may be of any length. Null text is treated as empty, a null tag as its own category, and
    a null size as zero. Null and conflicting labels are ignored. Rows are scored independently,
    including duplicates and rows with a null ID. Without labels every score is 0.5, which counts
    as ``kept``. Empty input produces empty output.
    """
    valid_labels = materialize(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    features = materialize(
        _extract_features(docs, tags).join(valid_labels, "doc_id", "left")
    )
    labelled = features.filter("label IS NOT NULL")
    unlabelled = features.filter("label IS NULL")
    fraction = 1.1 * max_labelled / max(1, labelled.count())
    sample = _collect_sample(labelled.filter(F.col("draw") < fraction), max_labelled)
    is_holdout = np.arange(len(sample)) % CALIBRATION_FOLDS == CALIBRATION_FOLDS - 1
    train = sample.filter(~is_holdout)
    holdout = sample.filter(is_holdout)

    models = {
        view: _fit_view(view, train, train[:0], holdout) for view in _VIEW_DIMENSIONS
    }
    for round_index in range(rounds if len(train) else 0):
        target_count = (round_index + 1) * pseudo_labels_per_round
        positive_rate = pc.mean(train["label"]).as_py()
        pseudo_labelled = _select_pseudo_labels(
            unlabelled, models, confidence, target_count, positive_rate
        )
        models = {
            view: _fit_view(
                view,
                train,
                pseudo_labelled.filter(pc.equal(pseudo_labelled["teacher"], other)),
                holdout,
            )
            for view, other in _OTHER_VIEW.items()
        }

    content_weight, page_weight, intercept = _fit_combiner(
        models, holdout
    ).weights.tolist()
    content_logit, page_logit = (model.odds_of(view) for view, model in models.items())
    return features.select(
        "doc_id",
        _sigmoid(content_logit).alias("content_score"),
        _sigmoid(page_logit).alias("page_score"),
        _sigmoid(
            content_weight * content_logit + page_weight * page_logit + intercept
        ).alias("score"),
    ).withColumn("kept", F.col("score") >= 0.5)


def _extract_features(docs: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Compute both feature views per row, and a hash-based sampling key ``draw`` in [0, 1]."""
    buckets = [
        F.pmod(F.hash(F.lit(tag), F.col(tag)), F.lit(TAG_BUCKETS)) for tag in tags
    ]
    views = make_rowwise_udf(
        _compute_feature_views, "content array<float>, page array<float>"
    )(text_bytes(), F.col("n_chars"), F.array(*buckets).cast("array<int>"))
    sampling_key = F.xxhash64(document_identity()) / 2.0**64 + 0.5
    features = docs.select("doc_id", sampling_key.alias("draw"), views.alias("views"))
    return features.select("doc_id", "draw", "views.*")


def _compute_feature_views(
    text: bytes, n_chars: int | None, tags: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    stats = measure(text)
    n_words = max(1, stats.n_words)
    word_chars = max(1, stats.word_chars)
    n_lines = max(1, stats.n_lines)
    content = [
        min(2, stats.word_chars / n_words / 10),
        min(1, stats.n_symbols / n_words),
        min(1, stats.n_exclamations / n_words),
        stats.n_repeat_words / n_words,
        stats.n_doubled_words / n_words,
        stats.n_stop_words / n_words,
        stats.n_letters / word_chars,
        stats.n_capitals / word_chars,
        stats.n_digits / word_chars,
    ]
    hashes = np.fromiter(map(crc32, text.lower().split()), np.int64)
    term_freqs = np.bincount(hashes % WORD_BUCKETS, minlength=WORD_BUCKETS) / n_words
    page = [
        log1p(max(0, n_chars or 0)) / 5,
        log1p(stats.n_lines) / 5,
        log1p(len(text) / n_lines) / 5,
        stats.longest_line / max(1, len(text)),
        stats.n_dup_lines / n_lines,
        stats.n_closed_lines / n_lines,
        stats.n_closed_lines == stats.n_lines,
    ]
    tag_counts = np.bincount(np.array(tags, int), minlength=TAG_BUCKETS)
    # Take square roots of the ratios so the L2 penalty does not suppress rare character or word types.
    return np.sqrt([*content, *term_freqs], dtype="f4"), np.append(
        page, tag_counts
    ).astype("f4")


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, Logistic],
    confidence: float,
    target_count: int,
    positive_rate: float,
) -> pa.Table:
    """Sample about ``target_count`` high-confidence rows per ``teacher`` view.

    The sample is stratified to match the known class ratio, ``positive_rate``.
    """
    predictions = [
        F.struct(
            F.lit(view).alias("teacher"), _sigmoid(model.odds_of(view)).alias("chance")
        )
        for view, model in models.items()
    ]
    confident = (
        unlabelled.select("*", F.inline(F.array(*predictions)))
        .filter(F.greatest("chance", 1 - F.col("chance")) >= confidence)
        .withColumn("label", F.round("chance"))
    )
    is_sampled = F.lit(False)
    for teacher, label, count in (
        confident.groupBy("teacher", "label").count().collect()
    ):
        fraction = (
            target_count * (positive_rate if label else 1 - positive_rate) / count
        )
        in_stratum = (F.col("teacher") == teacher) & (F.col("label") == label)
        is_sampled |= in_stratum & (F.col("draw") < fraction)
    return _collect_sample(confident.filter(is_sampled), 2 * target_count)


def _collect_sample(sampled: DataFrame, max_rows: int) -> pa.Table:
    return sampled.orderBy("draw").limit(max_rows).toArrow()


def _fit_view(
    view: str, train: pa.Table, pseudo_labelled: pa.Table, holdout: pa.Table
) -> Logistic:
    """Fit a calibrated classifier, capping total pseudo-label weight at half that of true labels."""
    features = np.vstack(
        [_to_feature_matrix(table[view], view) for table in (train, pseudo_labelled)]
    )
    labels = np.concatenate(
        [table["label"].to_numpy() for table in (train, pseudo_labelled)]
    )
    pseudo_weight = 0.5 * min(1, len(train) / max(1, len(pseudo_labelled)))
    model = Logistic.fit(
        features,
        labels,
        np.repeat([1, pseudo_weight], [len(train), len(pseudo_labelled)]),
    )
    return model.calibrated(
        _to_feature_matrix(holdout[view], view), holdout["label"].to_numpy()
    )


def _fit_combiner(models: dict[str, Logistic], holdout: pa.Table) -> Logistic:
    """Fit a stacking model on the views' log odds; use equal weights if either class is absent."""
    labels = holdout["label"].to_numpy()
    if len(np.unique(labels)) < 2:
        return Logistic(np.array([0.5, 0.5, 0.0]))
    logits = [
        model.odds(_to_feature_matrix(holdout[view], view))
        for view, model in models.items()
    ]
    return Logistic.fit(np.column_stack(logits), _smooth_labels(labels))


def _smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which prevent overconfidence on small samples."""
    n_positive = labels.sum()
    return np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, _VIEW_DIMENSIONS[view])


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))
