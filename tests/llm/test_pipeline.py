"""End-to-end tests of the pipeline stages on a synthetic corpus with seeded edge cases."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from gatherlake.llm.tables import SCHEMAS, read_table
from gatherlake.scratch import materialize
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import create_df, collect_tuples


def write_corpus(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        create_df(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    clean = {n: generate_text(rng, 80) for n in range(120)} | {
        120: None,
        121: generate_text(rng, 50_000),
    }
    clean[None] = generate_text(rng, 80)
    # "zork" is a placeholder for a toxic word.
    toxic = {
        n: f"{generate_text(rng, 40)} zork {generate_text(rng, 40)} zork"
        for n in range(200, 230)
    }
    duplicates = {300: clean[1], 301: clean[2].replace(" ", "\n"), 302: ""}
    contaminated = {
        400: f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}"
    }
    texts = clean | toxic | duplicates | contaminated
    rows = [
        (n, text, None, rng.choice(["a", "a", "b", None])) for n, text in texts.items()
    ]
    labels = [(n, None, int(n in toxic)) for n in [*range(100), *range(200, 220)]]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows + rows[:3],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    docs_df, ids_by_stage = (
        add_conflicting_columns(read_table(spark, data_dir, "documents")),
        {},
    )
    # Deliberately corrupt one text with an invalid UTF-8 byte.
    docs_df = docs_df.withColumn(
        "text", F.expr("IF(doc_id = 9, text || string(X'FF'), text)")
    )

    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir), name)
        if name != "token_packing":
            assert docs_df.columns == input_df.columns
            ids_by_stage[name] = [n for (n,) in collect_tuples(docs_df, "doc_id")]

    assert set(ids_by_stage["toxicity"]) == {*clean, *duplicates, *contaminated}
    assert ids_by_stage["near_dedup"] == [*range(122), 400, None]
    assert ids_by_stage["decontamination"] == [*range(122), None]
    assert set(ids_by_stage["mixing"]) < set(clean) and len(
        set(ids_by_stage["mixing"])
    ) < len(ids_by_stage["mixing"])
    doc_starts_df = docs_df.selectExpr(
        "inline(arrays_zip(doc_ids, doc_offsets))"
    ).filter("doc_offsets = 0")
    assert [n for (n,) in collect_tuples(doc_starts_df, "doc_ids")] == ids_by_stage[
        "mixing"
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_corpus(spark, tmp_path))) == []
    )
