"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and pack documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory. See each
stage's operator for how it handles null, empty and very long texts, null ids and sources, duplicate
rows and empty tables. Every stage except the last returns exactly its input columns.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.llm.decontamination import drop_contaminated
from gatherlake.llm.mixing import compute_sampling_rates, resample_documents
from gatherlake.llm.packing import pack_documents, write_packed
from gatherlake.llm.simhash import drop_near_duplicates
from gatherlake.llm.tables import read_table
from gatherlake.llm.toxicity import drop_toxic, fit_toxicity, build_span_examples
from gatherlake.scratch import materialize
from gatherlake.session import build_session, tune_shuffle_partitions


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    labels = read_table(spark, sf_dir, "labels").selectExpr("doc_id", "toxic AS label")
    return drop_toxic(docs, fit_toxicity(build_span_examples(docs, labels)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    return resample_documents(
        rows, compute_sampling_rates(docs, temperature=2.0)
    ).select("document.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document, including repeats, and pack the ids into 2,048-token sequences."""
    return pack_documents(docs, length=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    spark = build_session()
    tune_shuffle_partitions(spark, args.corpus)
    write_packed(run(spark, args.corpus), args.output)


if __name__ == "__main__":
    main()
