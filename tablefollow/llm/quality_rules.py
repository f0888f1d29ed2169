"""Quality filtering by weak supervision.

Each rule votes good, votes bad or abstains. No labels are needed: expectation-maximisation
estimates from the rules' agreement how far each can be trusted (Dawid and Skene, 1979), and a
document is kept by its posterior probability, so that one failed rule need not remove it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import quote
from tablefollow.llm.documents import document_identity, materialize
from tablefollow.llm.text_signals import compute_signals

# The model is fitted on the counts of the vote patterns, of which there are 3**12 at most.
MAX_RULES = 12
BAD, ABSTAIN, GOOD = 0, 1, 2

# What is assumed of any rule beforehand: its votes (bad, none, good) on bad and on good documents.
PRIOR_VOTES = np.array([[0.40, 0.30, 0.30], [0.01, 0.30, 0.69]])
PRIOR_GOOD_SHARE = 0.8
PRIOR_WEIGHT = 0.02

BASE_FAILURE_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class Rule:
    """Two SQL conditions on a text's signals. The rule abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        """The rule's vote on a row of signals."""
        return F.expr(
            f"if({self.bad_if}, {BAD}, if({self.good_if}, {GOOD}, {ABSTAIN}))"
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule(
        "stop_words", "n_stop_words < 0.04 * n_words", "n_stop_words >= 0.12 * n_words"
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words <= 0.2 * n_words",
    ),
    Rule(
        "doubled_words",
        "n_doubled_words > 0.2 * n_words",
        "n_doubled_words <= 0.05 * n_words",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "closed_lines",
        "n_closed_lines < 0.3 * n_lines",
        "n_closed_lines >= 0.8 * n_lines",
    ),
    Rule("capitals", "n_capitals > 0.4 * n_letters", "n_capitals <= 0.1 * n_letters"),
    Rule("exclamations", "n_exclamations > 0.2 * n_words"),
    Rule("letters", "n_letters < 0.7 * word_chars", "n_letters >= 0.9 * word_chars"),
    Rule("digits", "n_digits > 0.25 * word_chars"),
)


@dataclass(frozen=True)
class LabelModel:
    """``shares[class]`` of bad and good documents, and ``votes[rule, class, vote]`` as chances."""

    shares: np.ndarray
    votes: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, rounds: int = 200
    ) -> "LabelModel":
        """Estimate the model from distinct rows of votes and how many documents gave each.

        The prior weighs a fixed share of the corpus. It names the classes, and keeps a corpus
        without bad documents from being split in two along some harmless difference.
        """
        weight = 10 + PRIOR_WEIGHT * counts.sum()
        prior_shares = np.array([1 - PRIOR_GOOD_SHARE, PRIOR_GOOD_SHARE])
        model = cls(prior_shares, np.tile(PRIOR_VOTES, (patterns.shape[1], 1, 1)))
        for _ in range(rounds):
            good = model.posterior(patterns)
            masses = np.stack([1 - good, good]) * counts
            seen = np.array(
                [[np.bincount(by, mass, 3) for mass in masses] for by in patterns.T]
            )
            totals = masses.sum(axis=1)
            shares = (totals + weight * prior_shares) / (counts.sum() + weight)
            votes = (seen + weight * PRIOR_VOTES) / (totals + weight)[:, None]
            model, change = cls(shares, votes), np.abs(votes - model.votes).max()
            if change < 1e-9:
                break
        return model

    def accuracies(self) -> np.ndarray:
        """For each rule, the chance that it is right when it votes."""
        joint = self.votes * self.shares[:, None]
        right = joint[:, 0, BAD] + joint[:, 1, GOOD]
        wrong = joint[:, 1, BAD] + joint[:, 0, GOOD]
        return right / (right + wrong)

    def evidence(self) -> np.ndarray:
        """The log odds of good that ``[rule, vote]`` adds: none for abstaining, never reversed."""
        odds = np.log(self.votes[:, 1] / self.votes[:, 0])
        return np.clip(odds, [-np.inf, 0, 0], [0, 0, np.inf])

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The chance that a document is good, for each row of votes."""
        added = self.evidence()[np.arange(patterns.shape[1]), patterns].sum(axis=1)
        return 1 / (1 + np.exp(-self._prior_odds() - added))

    def posterior_of(self, votes: Column) -> Column:
        """:meth:`posterior` for an array column of votes."""
        odds = F.lit(self._prior_odds())
        for rule, added in enumerate(self.evidence().tolist()):
            odds += F.lit(added)[votes[rule]]
        return 1 / (1 + F.exp(-odds))

    def _prior_odds(self) -> float:
        return float(np.log(self.shares[1] / self.shares[0]))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Let the rules vote on every document, fit the model on all votes, and give verdicts.

    Every row gets ``doc_id``, ``identity``, its signals, ``failed_rules``, ``quality`` (the
    posterior), ``base_failed`` (under 50 words, or mostly repeated phrases) and ``kept`` (the
    posterior reaches ``threshold`` and the base did not fail). Other input columns are ignored.

    A null or empty text has no words, gets no votes and fails the base; texts may be of any
    length. Rows are judged one by one, also if they are repeated or have no id. An empty table
    gives an empty one.
    """
    return _with_quality_verdicts(
        docs, [F.col("doc_id"), document_identity()], rules, threshold
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns and their ``quality``.

    That replaces an input column of the same name. Rows wait for the model beside their votes, so
    no text is shuffled or measured twice.
    """
    own = [F.col(quote(name)) for name in docs.columns if name.lower() != "quality"]
    judged = _with_quality_verdicts(
        docs, [F.struct(*own).alias("row")], rules, threshold
    )
    return judged.filter("kept").select("row.*", "quality")


def _with_quality_verdicts(
    docs: DataFrame, carried: Sequence[Column], rules: Sequence[Rule], threshold: float
) -> DataFrame:
    """The ``carried`` columns of every row, followed by its signals and its verdict."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    measured = docs.select(*carried, compute_signals().alias("signals")).select(
        "*", "signals.*"
    )
    votes = [
        F.when(F.col("n_words") > 0, rule.vote()).otherwise(ABSTAIN) for rule in rules
    ]
    voted = materialize(measured.drop("signals").withColumn("votes", F.array(*votes)))
    found = sorted(voted.groupBy("votes").count().collect())
    patterns = np.array([row["votes"] for row in found], int).reshape(-1, len(rules))
    model = LabelModel.fit(patterns, np.array([row["count"] for row in found], float))

    names = F.lit([rule.name for rule in rules])
    return (
        voted.withColumn(
            "failed_rules", F.filter(names, lambda _, at: F.col("votes")[at] == BAD)
        )
        .withColumn("quality", model.posterior_of(F.col("votes")))
        .withColumn("base_failed", F.expr(BASE_FAILURE_SQL))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
        .drop("votes")
    )
