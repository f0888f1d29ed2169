"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for several epochs. A document's virtual
finish time is ``cumulative source words / source target``. Sorting by that time interleaves the
sources so that every prefix has the target proportions; the mix is the prefix that fits the
budget. Both running sums are range-partitioned, so no source has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.llm.documents import (
    count_words,
    document_identity,
    materialize,
    with_documents,
)
from tablefollow.operators.ordered import order_in_ranges, row_number, total


@dataclass(frozen=True)
class Mix:
    """The result of :func:`plan_mix`.

    ``queue`` has one row per document and ``epoch``. ``position`` is the row's word offset in the
    global order, and ``is_taken`` indicates whether it is selected for the mix.
    """

    queue: DataFrame

    def schedule(self) -> DataFrame:
        """Return the selected document copies, with ``position`` defining the training order."""
        return self.queue.filter("is_taken").select(
            "doc_id", "source", "size", "epoch", "position"
        )

    def per_document(self) -> DataFrame:
        """Return each input row's source target, selected ``copies`` and selected word count."""
        columns = ["doc_id", "size", "source_size", "target"]
        return (
            self.queue.groupBy("row_no", "source", *columns)
            .agg(F.count_if("is_taken").alias("copies"))
            .selectExpr(*columns, "copies * size AS taken", "copies", "source")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return full rows from the original ``docs``, one per selected copy, in schedule order."""
        selected = self.queue.filter("is_taken").select("identity", "position")
        return (
            with_documents(selected, docs, "source").orderBy("position").select("row.*")
        )


def measure_sizes(docs: DataFrame) -> DataFrame:
    """Materialize the inputs for mixing: ``doc_id``, ``identity``, ``source`` and ``size`` in words.

    Null text has zero words; text length is unlimited. Other columns are ignored.
    """
    row_id = F.monotonically_increasing_id().alias("row_no")
    size = count_words().alias("size")
    return materialize(
        docs.select("doc_id", document_identity("source"), "source", size, row_id)
    )


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(
        sizes.selectExpr("source IS NULL AS is_null", "source").distinct()
    )
    ranked = order_in_ranges(sources, [], ["is_null", "source"], sources.count())
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    return ranked.running(rank=row_number()).rows.select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix from :func:`measure_sizes` output and one ``(source, weight)`` row per source.

    The budget is ``budget_share`` times the total word count. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources by
    weight. Documents are never split, so a source undershoots its target by less than one document.

    Null is treated as a regular source. Sources with no weight and documents with no words are
    excluded. Each row is queued separately, including duplicates and rows with null IDs. A hash of
    the document and ``seed`` sets the shuffle order and breaks ties, so results are deterministic.
    Empty input returns an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    row_count, total_words = sizes.agg(F.count("*"), F.sum("size")).first()
    budget = budget_share * (total_words or 0)
    keyed = sizes.withColumn("queue", F.struct("source"))
    targets = _allocate_targets(keyed, weights, budget, max_epochs)

    shuffled = keyed.withColumn("draw", F.xxhash64(F.lit(seed), "identity"))
    by_source = order_in_ranges(
        shuffled, ["queue"], ["draw", "identity", "row_no"], row_count
    )
    with_finish_times = materialize(
        by_source.running(source_words=total("size"))
        .rows.join(targets, "queue")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "finish", F.expr("try_divide(epoch * source_size + source_words, target)")
        )
        .drop("queue", "source_words")
    )
    eligible_words_sql = "if(target > 0, size, 0)"
    sort_cols = ["finish", "draw", "identity", "row_no", "epoch"]
    queue = order_in_ranges(with_finish_times, [], sort_cols, row_count * max_epochs)
    with_positions = queue.running(position=total(eligible_words_sql, before=True)).rows
    is_selected = F.expr(f"{eligible_words_sql} > 0") & (
        F.col("position") + F.col("size") <= budget
    )
    return Mix(with_positions.withColumn("is_taken", is_selected))


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, subject to each source's cap."""
    sources = materialize(
        sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.select(F.struct("source").alias("queue"), "weight"), "queue", "left"
        )
        .withColumn("weight", F.expr("greatest(double(weight), 0D)"))
    )
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            budget - capped_words
        ) / uncapped_weight <= words_per_weight * (1 + 1e-14):
            break
        words_per_weight = (budget - capped_words) / uncapped_weight
    return sources.select(
        "queue", "source_size", F.least(weight * words_per_weight, cap).alias("target")
    )
