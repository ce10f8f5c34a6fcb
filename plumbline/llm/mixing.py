"""Mix sources to target weights by Efraimidis-Spirakis sampling. Uses built-in functions only.

Each source's target is filled first with full epochs, which include every document once. The rest
is a weighted sample without replacement: each document gets an exponential sampling key divided by
its quality, and documents are selected in key order while their cumulative size fits the budget.

To avoid sorting a whole source in one task, keys are grouped into ordered buckets. A prefix sum of
bucket sizes finds the bucket where the budget runs out, and only that bucket is sorted. Both steps
process about sqrt(n) rows for a source of n documents. Keys are derived from hashes, so results are
deterministic across reruns and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.text import count_characters, null_to_empty, split_words
from plumbline.operators.lookup import Lookup
from plumbline.operators.numbering import add_row_numbers
from plumbline.runtime import checkpoint

#: Quality scores are clipped to this range; null and NaN map to the lower bound.
QUALITY_RANGE = (1e-9, 1e9)

_UNIFORM_BITS = 52


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much to sample from each source.

    ``weights`` maps source names to relative weights; unlisted sources are excluded. A sequence of
    weights is assigned to the sources in code point order, nulls last, cycling as needed. The mix
    is ``volume`` times the size of the corpus. Each source is capped at ``max_epochs`` times its
    own size, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan, applied through a lookup join on ``source``."""

    #: The ``doc_id``, ``source``, ``size`` and sampling ``key`` of each input row.
    keys: DataFrame
    _keyed_docs: DataFrame
    _cuts: Lookup

    def allotments(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, source-level ``source_size`` and
        ``target``, ``taken`` (size times copies), ``source`` and ``copies``."""
        sampled_size = (F.col("copies") * F.col("size")).alias("taken")
        allocations = self._with_copies(self.keys)
        return allocations.select(
            "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the sampled input rows with their original columns, one row per copy."""
        allocations = self._with_copies(self._keyed_docs)
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return allocations.select("document", repeats).select("document.*")

    def _with_copies(self, keyed_df: DataFrame) -> DataFrame:
        is_sampled = (_sampling_key_bucket() < F.col("last_cell")) | (
            F.col("key") <= F.col("last_key")
        )
        copies = F.col("epochs") + F.when(is_sampled, 1).otherwise(0)
        return self._cuts.attach(keyed_df).withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> MixPlan:
    """Plan the number of copies of each row of ``docs``, which must also have a ``source`` column.

    ``size`` defaults to the word count, and ``quality`` to :func:`prose_quality`. A null text or
    size counts as 0, null sources form their own group, and a source of size 0 contributes nothing.
    Documents are never split, so a source misses its target by at most half a document. Rows with
    the same id, size and quality get the same key, so they are selected or skipped together.
    """
    keyed_docs = _with_sampling_keys(docs, size, quality, config.seed)
    keys = checkpoint(keyed_docs.drop("document"))
    source_budgets = Lookup(_compute_source_budgets(keys, config), ["source"])
    return MixPlan(keys, keyed_docs, Lookup(_cuts(keys, source_budgets), ["source"]))


def prose_quality(text: Column, text_words: Column) -> Column:
    """Return a quality weight from 0 to 1 that penalizes repeated words and a high symbol ratio.

    Lexical diversity is measured on a log scale (Herdan's C) to avoid penalizing long texts.
    """
    n_words = F.size(text_words)
    diversity = F.try_divide(
        F.log1p(F.size(F.array_distinct(text_words))), F.log1p(n_words)
    )
    return diversity * F.try_divide(
        n_words, n_words + count_characters(text, "#*$%&|<>!")
    )


def _with_sampling_keys(
    docs: DataFrame, size: Column | None, quality: Column | None, seed: int
) -> DataFrame:
    """Add the sampling ``key``, the log of an exponential variate whose rate is the quality."""
    text, (min_quality, max_quality) = null_to_empty("text"), map(F.lit, QUALITY_RANGE)

    def compute_metrics(text_words: Column) -> Column:
        doc_size = F.size(text_words) if size is None else size
        weight = (
            prose_quality(text, text_words)
            if quality is None
            else quality.cast("double")
        )
        return F.struct(
            F.greatest(doc_size.cast("long"), F.lit(0)).alias("size"),
            F.least(
                F.greatest(F.nanvl(weight, min_quality), min_quality), max_quality
            ).alias("quality"),
        )

    text_words = split_words(text) if size is None or quality is None else F.lit(None)
    metrics_df = docs.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.col("source").cast("string"),
        F.inline(F.transform(F.array(text_words), compute_metrics)),
    )
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "size"), 64 - _UNIFORM_BITS
    )
    exponential = -F.log((hash_bits + 0.5) / float(1 << _UNIFORM_BITS))
    return metrics_df.withColumn("key", F.log(exponential / F.col("quality"))).drop(
        "quality"
    )


def _compute_source_budgets(keys: DataFrame, config: MixConfig) -> DataFrame:
    """Compute source sizes and targets, splitting each target into ``epochs`` and ``remainder``."""
    sources = keys.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        (F.sqrt(F.count("*")) / 4).alias("resolution"),
    )
    weighted = checkpoint(_with_weights(sources, config.weights))
    size_cap = F.col("source_size") * float(config.max_epochs)
    target = F.least(
        size_cap, F.col("weight") * _size_per_weight(weighted, size_cap, config.volume)
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    return weighted.withColumns(
        {
            "target": target,
            "epochs": epochs,
            "remainder": target - epochs * F.col("source_size"),
        }
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn(
            "weight", F.greatest(F.coalesce(*cases, F.lit(0.0)), F.lit(0.0))
        )

    sortable = sources.withColumns(
        {"is_null": source.isNull(), "name": null_to_empty(source)}
    )
    numbered = add_row_numbers(sortable, [], ["is_null", "name"], "place")
    weight_array = F.lit([max(float(value), 0.0) for value in weights])
    weight = F.get(weight_array, ((F.col("place") - 1) % len(weights)).cast("int"))
    return numbered.select(*sources.columns, weight.alias("weight"))


def _size_per_weight(sources: DataFrame, size_cap: Column, volume: float) -> float:
    """Use water-filling to find the size per unit weight at which uncapped sources fill the mix."""
    scale = 0.0
    while True:
        is_capped = size_cap <= F.col("weight") * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, size_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (volume * total_size - capped_size) / uncapped_weight)
            <= scale
        ):
            return scale
        scale = next_scale


def _cuts(keys: DataFrame, source_budgets: Lookup) -> DataFrame:
    """Add each source's cutoff bucket, where its remainder runs out, and last key sampled in it."""
    size, budget = F.col("size"), F.col("budget")

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum(size).over(Window.partitionBy("source").orderBy(order_col)) - size

    buckets = (
        source_budgets.attach(keys)
        .where("remainder > 0")
        .groupBy(
            "source",
            "resolution",
            "remainder",
            _sampling_key_bucket().alias("last_cell"),
        )
        .agg(F.sum(size).alias("size"))
        .withColumn("budget", F.col("remainder") - sum_preceding_sizes("last_cell"))
    )
    cutoff_buckets = Lookup(
        buckets.where((budget >= 0) & (budget < size)).drop("size", "remainder"),
        ["source"],
    )
    cutoff_keys = (
        cutoff_buckets.attach(keys)
        .where(_sampling_key_bucket() == F.col("last_cell"))
        .groupBy("source", "last_cell", "budget", "key")
        .agg(F.sum(size).alias("size"))
        .withColumn("fits", sum_preceding_sizes("key") + size / 2 <= budget)
        .groupBy(F.col("source").alias("cut_source"), "last_cell")
        .agg(F.max(F.when(F.col("fits"), F.col("key"))).alias("last_key"))
    )
    join_condition = F.col("source").eqNullSafe(F.col("cut_source"))
    return source_budgets.table.join(cutoff_keys, join_condition, "left").drop(
        "cut_source"
    )


def _sampling_key_bucket() -> Column:
    """Bucket the sampling key. Key density is at most 1/e for any qualities, which limits skew."""
    return F.floor(F.col("key") * F.col("resolution"))
