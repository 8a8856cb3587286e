"""Queries that run each operator on its corpus table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.llm.decontamination import find_leaks
from gatherlake.llm.extraction import extract_main_text
from gatherlake.llm.mixing import compute_sampling_rates, resample_documents
from gatherlake.llm.packing import pack_documents, write_packed
from gatherlake.llm.quality import fit_ranking, build_preference_pairs, score_quality
from gatherlake.llm.search import is_valid_vector, search_top_k
from gatherlake.llm.sharding import assign_shards, shard_for_key, build_uniform_layout
from gatherlake.llm.simhash import cluster_near_duplicates
from gatherlake.llm.tables import read_table
from gatherlake.llm.toxicity import fit_toxicity, score_toxicity, build_span_examples
from gatherlake.llm.training import assign_fold
from gatherlake.operators.joins import skew_safe_join
from gatherlake.scratch import new_scratch_path

# Reference implementation of nearest_vectors in DuckDB SQL; not designed to scale.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a fifth of the labels."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = assign_fold(5) == 0
    labels = _read_training_labels(spark, corpus_dir, "toxic", held_out)
    model = fit_toxicity(build_span_examples(docs, labels))
    return score_toxicity(docs, model).select(*_prediction_columns(held_out), "spans")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a third of the labels."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = assign_fold(3) == 1
    labels = _read_training_labels(spark, corpus_dir, "quality", held_out)
    weights = fit_ranking(build_preference_pairs(docs, labels))
    return score_quality(docs, weights, reject=labels).select(
        *_prediction_columns(held_out), "strength"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_table(spark, corpus_dir, "documents"), 3, radius=2
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum overlap."""
    docs = read_table(spark, corpus_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, corpus_dir, "benchmark"))
    summaries = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return skew_safe_join(
        docs.select("doc_id"), summaries, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "overlap IS NOT NULL AS contaminated",
        "coalesce(overlap, 0D) AS overlap",
        "coalesce(item_ids, array()) AS item_ids",
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids, write them and read them back."""
    sequences = pack_documents(read_table(spark, corpus_dir, "documents"))
    return write_packed(sequences, new_scratch_path(spark, "packed"))


def page_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages")).drop("html")


def mixed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, corpus_dir, "documents")
    return resample_documents(docs, compute_sampling_rates(docs))


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every fiftieth id.

    Embeddings are quantized in steps of 1/256, and self-matches are excluded.
    """
    valid_vectors = read_table(spark, corpus_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    quantized = valid_vectors.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    )
    return search_top_k(
        quantized.filter("vec_id % 50 = 0"), quantized, 5, exclude_self=True
    )


def document_shards(
    spark: SparkSession, corpus_dir: str, shards: int = 16
) -> DataFrame:
    """Return each document's placement in a uniform layout, and its shard if one more is added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    digests = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out_shard = shard_for_key("doc_id", build_uniform_layout(shards + 1))
    return assign_shards(digests, build_uniform_layout(shards)).withColumn(
        "grown_shard", scaled_out_shard
    )


def _read_training_labels(
    spark: SparkSession, corpus_dir: str, name: str, held_out: Column
) -> DataFrame:
    """Read the label column ``name``, excluding held-out rows."""
    labels = read_table(spark, corpus_dir, "labels")
    return labels.filter(~held_out).select("doc_id", F.col(name).alias("label"))


def _prediction_columns(held_out: Column) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    ]
