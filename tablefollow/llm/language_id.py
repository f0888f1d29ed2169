"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.llm.arrays import slices_by_weight
from tablefollow.llm.documents import text_bytes

UNDETERMINED = "und"
# The model has one weight per language and bucket. It is broadcast, so cap it at 64 MB.
MAX_WEIGHTS = 1 << 24

_CHARS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgrams:
    """Lowercase character n-grams of length 1 to ``longest``, hashed to ``bits`` bits."""

    longest: int = 3
    bits: int = 16

    @property
    def buckets(self) -> int:
        """The number of hash buckets, also used as the sentinel index for a missing n-gram."""
        return 1 << self.bits

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the texts' n-gram count matrix in compressed sparse chunks of bounded size.

        Each chunk holds the slice of texts it covers, each text's first column, and
        ``buckets[length, column]`` for the n-grams starting at each character. A long text spans
        several chunks.
        """
        for part in slices_by_weight(pc.binary_length(texts).to_numpy() + 2, 1 << 20):
            decoded = (
                text.decode(errors="replace") for text in texts[part].to_pylist()
            )
            normalized = [f" {text.lower()} " for text in decoded]
            ends = np.cumsum([len(text) for text in normalized])
            joined = "".join(normalized) + " " * self.longest
            code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
            for start in range(0, ends[-1], _CHARS_PER_BATCH):
                size = min(_CHARS_PER_BATCH, ends[-1] - start)
                first, last = np.searchsorted(
                    ends, [start, start + size - 1], side="right"
                )
                boundaries = ends[first : last + 1] - start
                rows = slice(part.start + first, part.start + last + 1)
                buckets = self._hashed(code_points[start:], size, boundaries)
                yield rows, np.append(0, boundaries[:-1]), buckets

    def _hashed(
        self, code_points: np.ndarray, size: int, boundaries: np.ndarray
    ) -> np.ndarray:
        buckets = np.empty((self.longest, size), np.intp)
        hashes = np.zeros(size, np.uint32)
        for offset in range(self.longest):
            hashes = (hashes ^ code_points[offset : offset + size]) * _HASH_MULTIPLIER
            buckets[offset] = hashes >> np.uint32(32 - self.bits)
        for offset in range(1, self.longest):
            crossing = boundaries - offset
            buckets[offset:, crossing[(crossing >= 0) & (crossing < size)]] = (
                self.buckets
            )
        return buckets


@dataclass(frozen=True)
class LanguageClassifier:
    """A naive Bayes language classifier, created by :meth:`fit`.

    ``log_priors[language]`` holds the log priors and ``log_chances[language, bucket]`` holds the
    n-gram log likelihoods.
    """

    ngrams: CharNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_chances: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, ngrams: CharNgrams = CharNgrams(), smoothing: float = 0.1
    ) -> "LanguageClassifier":
        """Fit on n-gram counts of the full ``text`` per ``lang``; other columns are ignored.

        Rows with a null language or no letters are skipped. Duplicate rows are counted each time.
        """
        labelled = docs.filter(F.col("lang").isNotNull())
        max_languages = MAX_WEIGHTS // ngrams.buckets
        names = sorted(
            name
            for (name,) in labelled.select("lang").distinct().take(max_languages + 1)
        )
        if len(names) > max_languages:
            raise ValueError(
                f"{ngrams.bits} bits leave room for {max_languages} languages"
            )

        cell_counts = (
            labelled.filter(_has_letter())
            .select("lang", text_bytes().alias("data"))
            .mapInArrow(partial(_count_ngrams, ngrams, names), "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        count_matrix = np.zeros((len(names), ngrams.buckets + 1))
        count_matrix.ravel()[cell_counts["cell"].to_numpy()] = cell_counts[
            "n"
        ].to_numpy()
        observed_rows = np.flatnonzero(count_matrix[:, -1])
        counts = count_matrix[observed_rows, :-1] + smoothing
        doc_counts = count_matrix[observed_rows, -1]
        log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        languages = tuple(names[row] for row in observed_rows)
        log_priors = np.log(doc_counts / doc_counts.sum())
        return cls(
            ngrams, languages, log_priors, np.pad(log_likelihoods, ((0, 0), (0, 1)))
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its posterior probability, ``score``.

        Predictions depend only on the full text, of any length, so identical texts get identical
        results. Text that is null or has no letters gets ``und`` with score 0, as does all text if
        the model has no languages. Ties go to the language that sorts first. Empty input produces
        empty output.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        ngrams = self.ngrams
        names = pa.array(self.languages)
        weights = docs.sparkSession.sparkContext.broadcast(
            (self.log_priors, self.log_chances)
        )

        @F.arrow_udf("language string, posterior double")
        def classify(texts: pa.Array) -> pa.Array:
            log_priors, log_likelihoods = weights.value
            scores = np.repeat(log_priors[:, None], len(texts), axis=1)
            for rows, starts, buckets in ngrams.sparse_rows(texts):
                char_scores = log_likelihoods.take(buckets, axis=1).sum(axis=1)
                scores[:, rows] += np.add.reduceat(
                    char_scores, starts, axis=1, dtype=float
                )
            posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
            top_languages = names.take(scores.argmax(axis=0))
            return pa.StructArray.from_arrays(
                [top_languages, posterior], ["language", "posterior"]
            )

        prediction = classify(text_bytes())
        return docs.withColumns(
            {
                "lang_pred": F.when(_has_letter(), prediction["language"]).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(_has_letter(), prediction["posterior"]).otherwise(0.0),
            }
        )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _count_ngrams(
    ngrams: CharNgrams, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero cells of a partition's count matrix. The last column counts documents."""
    counts = np.zeros((len(languages), ngrams.buckets + 1), np.int64)
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["data"].filter(pc.equal(batch["lang"], language))
            lang_counts = counts[languages.index(language.as_py())]
            lang_counts[-1] += len(texts)
            for _, _, buckets in ngrams.sparse_rows(texts):
                lang_counts[:-1] += np.bincount(
                    buckets.ravel(), minlength=len(lang_counts)
                )[:-1]
    cells = counts.ravel()
    yield pa.record_batch({"cell": np.flatnonzero(cells), "n": cells[cells > 0]})
