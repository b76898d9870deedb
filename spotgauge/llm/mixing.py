"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue containing one copy of its documents per epoch, reshuffled for each epoch. A copy's virtual
finish time is the source's cumulative word count, including that copy, divided by the source's target. Sorting all
copies by finish time interleaves the sources proportionally throughout the mix, which is truncated at the word budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from spotgauge.llm.ordering import running_totals
from spotgauge.llm.rows import ROW_KEY, join_documents, row_key, text_or_empty
from spotgauge.operators.skew import LookupTable
from spotgauge.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a mix.

    The word budget is `budget` times the total word count. It is allocated by weight, with each source capped at
    `epochs` times its own word count.

    If `weights` is a mapping, unlisted sources get weight 0. If it is a sequence, weights are assigned round-robin to
    the sources in code point order. A null source is treated as a regular source and sorts last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    epochs: int = 1
    seed: int = 0

    def weight_of(self, source: Column, rank: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = (
                when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return coalesce(*cases, lit(0.0))
        return lit([float(weight) for weight in self.weights])[
            ((rank - 1) % len(self.weights)).cast("int")
        ]


def _source_sort_key() -> Column:
    """Return a non-null sort key for `source` that orders nulls last."""
    return coalesce(concat(lit("0"), "source"), lit("1"))


def _source_row_key() -> Column:
    return row_key().withField("queue", _source_sort_key())


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each `queue` with its `source_size`, `target` and starting word offset, plus the total word budget."""
    sources = materialize(
        doc_sizes.groupBy("queue", "source").agg(F.sum("size").alias("source_size"))
    )
    sources = running_totals(
        sources.withColumn("one", lit(1)),
        ["queue"],
        rank="one",
        size_so_far="source_size",
    )
    weight = config.weight_of(col("source"), col("rank"))
    limit = config.epochs * col("source_size")
    sources = sources.withColumns(
        {"weight": weight, "limit": when(weight > 0, limit).otherwise(0)}
    )

    # Sources reach their limits in this order. Capping the first k and allocating the remaining budget to the others
    # gives a lower bound on the words per unit of weight. The bound is exact for the correct k, so take the maximum.
    sources = sources.withColumn("full_at", try_divide("limit", "weight"))
    sources = materialize(
        running_totals(
            sources, ["full_at", "queue"], limit_so_far="limit", weight_so_far="weight"
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = config.budget * (total_words or 0)
    remaining_words = budget - col("limit_so_far") + col("limit")
    remaining_weight = lit(total_weight) - col("weight_so_far") + col("weight")
    words_per_weight = (
        sources.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    target = least(col("limit").cast("double"), words_per_weight * col("weight"))
    queue_offset = config.epochs * (col("size_so_far") - col("source_size"))
    return (
        sources.select(
            "queue",
            "source_size",
            target.alias("target"),
            queue_offset.alias("queued_before"),
        ),
        budget,
    )


def build_schedule(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and epoch, with its `finish` time, `position` in the mix and `is_taken` flag.

    `size` is the document's word count, split on ASCII whitespace, and `position` is the cumulative word count up to
    and including it. Documents are never split, so a source falls short of its target by less than one of its
    documents. Each row is scheduled independently under a `row_id`, even if it has a null or duplicate `doc_id` or no
    words. The result is deterministic: the random order hashes id, text and source, and ties go to the earlier source.
    """
    word_count = regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    doc_sizes = documents.select(
        _source_row_key().alias(ROW_KEY),
        "source",
        _source_sort_key().alias("queue"),
        word_count.alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row_id", monotonically_increasing_id())
    )
    targets, budget = _compute_source_targets(doc_sizes, config)

    queue_order = ["queue", "epoch", "draw", ROW_KEY, "row_id"]
    copies = doc_sizes.drop("source").withColumn(
        "epoch", explode(sequence(lit(1), lit(config.epochs)))
    )
    copies = copies.withColumn("draw", xxhash64(lit(config.seed), "epoch", ROW_KEY))
    copies = LookupTable.of(targets, ["queue"]).attach(
        copies, spread_by="draw", reused=True
    )
    finish_time = coalesce(
        try_divide(col("queued") - col("queued_before"), col("target")),
        lit(float("inf")),
    )
    with_finish_time = running_totals(copies, queue_order, queued="size").withColumn(
        "finish", finish_time
    )
    schedule = running_totals(
        with_finish_time.drop("queued", "queued_before"),
        ["finish", *queue_order],
        position="size",
    )
    return schedule.withColumn(
        "is_taken", (col("position") <= budget) & (col("target") > 0)
    ).drop("draw")


def count_sampled_words(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, the source's `target` and the words sampled (`taken`) per input row."""
    doc_columns = [
        col(ROW_KEY)["doc_id"].alias("doc_id"),
        "size",
        "source_size",
        "target",
    ]
    sampled_words = F.sum(when(col("is_taken"), col("size")).otherwise(0)).alias(
        "taken"
    )
    return (
        build_schedule(documents, config)
        .groupBy("row_id", *doc_columns)
        .agg(sampled_words)
        .drop("row_id")
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled copy, with the original `document` and the `position` to sort the mix by."""
    sampled = (
        build_schedule(documents, config).where("is_taken").select(ROW_KEY, "position")
    )
    return join_documents(documents, sampled, _source_row_key()).select(
        "position", "document"
    )
