"""Mix sources to target weights with Poisson resampling, using only DataFrame functions.

A source's sampling rate is its target size divided by its actual size. The number of copies of each
document is drawn from a Poisson distribution with that mean, so the mix matches the weights in
expectation without sorting, indexing or collecting any source.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatherlake.llm.draws import seeded_hash, uniform
from gatherlake.llm.sized import materialize_with_size
from gatherlake.operators.frames import create_local_df, spread
from gatherlake.scratch import new_scratch_path, write_with_metrics

# Above this count, a document's copies are generated in blocks across multiple tasks.
_COPIES_PER_BLOCK = 1000


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size`` in bytes, target ``share`` and sampling ``rate``.

    Without ``weights``, a source's weight is ``size ** (1 / temperature)``. The mix is ``epochs``
    times the input size. A document's size is its UTF-8 byte count plus one, so empty and null
    texts still count. Null is treated as a separate source. Sources missing from ``weights`` get
    rate 0, and the weight of a source with no documents is redistributed among the others.
    """
    numeric_args = [epochs, temperature, *(weights or {}).values()]
    if not all(0 <= value < math.inf for value in numeric_args) or not temperature:
        raise ValueError(
            "Weights and epochs must be finite and not negative, temperature positive"
        )
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1).cast("long"))
    sources = docs.groupBy("source").agg(size.alias("size"))
    if weights is None:
        weighted = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        rows = [
            {"named": name, "weight": float(weight)} for name, weight in weights.items()
        ]
        targets = create_local_df(
            docs.sparkSession, rows, "named string, weight double"
        )
        weighted = sources.join(targets, F.expr("source <=> named"), "left").fillna(
            {"weight": 0}
        )
    weighted, totals = write_with_metrics(
        weighted,
        new_scratch_path(docs.sparkSession, "sources"),
        size=F.sum("size"),
        weight=F.sum("weight"),
    )
    if totals["size"] and not totals["weight"]:
        raise ValueError("No source of the documents has a positive weight")
    share = F.col("weight") / (totals["weight"] or 1.0)
    rate = share * float(epochs * (totals["size"] or 0)) / F.col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document by a Poisson draw at its source's ``rate``, and shuffle the copies.

    Adds a zero-based ``copy_no`` and a ``shuffle_key``, replacing any columns with those names, and
    sorts the result globally by ``shuffle_key``. Draws are determined by ``seed`` and ``doc_id``
    (or the text if the id is null), so duplicate rows get the same draw and each is replicated.
    Texts are unchanged. Sources without a rate are dropped, and empty input gives empty output.
    """
    cdfs = materialize_with_size(
        _build_poisson_cdfs(rates), "poisson", 64 + 8 * F.size("cumulative")
    )
    input_cols = docs.drop("copy_no", "shuffle_key").columns
    # Temporarily alias the input columns by position to avoid name collisions.
    aliases = {name: f"column_{index}" for index, name in enumerate(input_cols)}
    doc_key = F.coalesce(
        F.col(aliases["doc_id"]).cast("string"), F.col(aliases["text"])
    )
    keyed_docs = (
        docs.drop("copy_no", "shuffle_key")
        .toDF(*aliases.values())
        .select(
            "*",
            _null_safe_source_key(aliases["source"]),
            seeded_hash(seed, doc_key).alias("identity"),
            uniform(seed, F.lit("count"), doc_key).alias("draw"),
        )
    )
    docs_with_counts = cdfs.join_to(keyed_docs, ["source_key"]).selectExpr(
        *aliases.values(),
        "identity",
        "least + size(filter(cumulative, p -> p < draw)) AS copies",
    )
    blocks = docs_with_counts.selectExpr(
        "*",
        f"explode(IF(copies > 0, sequence(0L, copies - 1, {_COPIES_PER_BLOCK}L), NULL)) AS start",
    )
    if not rates.filter(F.col("rate") > _COPIES_PER_BLOCK).isEmpty():
        blocks = spread(blocks, "identity", "start")
    copies = blocks.selectExpr(
        "*",
        f"explode(sequence(start, least(start + {_COPIES_PER_BLOCK}, copies) - 1)) AS copy_no",
    )
    shuffle_key = seeded_hash(seed, "identity", "copy_no").alias("shuffle_key")
    shuffled = copies.select(*aliases.values(), "copy_no", shuffle_key).orderBy(
        "shuffle_key"
    )
    return shuffled.toDF(*input_cols, "copy_no", "shuffle_key")


def _null_safe_source_key(column: str) -> Column:
    """Wrap the source column in an array to make a null-safe join key."""
    return F.array(column).alias("source_key")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF per source, starting at ``least``, the lowest count that can be drawn.

    The tails beyond nine standard deviations are truncated, as their probability is below the
    smallest uniform draw. Probabilities use the recurrence ``p(n) / p(n - 1) = rate / n``, computed
    in log space to avoid underflow at any rate.
    """
    half_width = F.expr("9 * sqrt(rate) + 15")
    min_count = F.greatest(F.floor(F.col("rate") - half_width), F.lit(0))
    counts = F.explode(F.sequence(min_count, F.ceil(F.col("rate") + half_width))).alias(
        "n"
    )
    source_window = Window.partitionBy("source_key")
    cumulative_window = source_window.orderBy("n")
    log_mass = F.sum(F.expr("ln(rate / greatest(n, 1))")).over(cumulative_window)
    return (
        rates.filter("rate > 0")
        .select(_null_safe_source_key("source"), "rate", counts)
        .withColumn("log_mass", log_mass)
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "p",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source_key")
        .agg(
            F.min("n").alias("least"),
            F.sort_array(F.collect_list("p")).alias("cumulative"),
        )
    )
