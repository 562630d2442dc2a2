"""End-to-end tests for the corpus pipeline. The corpus and its toxic words are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

import corpus_pipeline
from loanstrata.sources.scratch import materialize
from tests.builders import to_multiset, table
from tests.llm.corpora import (
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a corpus with, in ID order, 300 clean, 60 toxic, 20 near-duplicate and 10 contaminated documents."""
    rng = random.Random(23)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    vocabulary = generate_words(rng, 1_000)
    toxic_words = generate_words(rng, 5)
    benchmark_words = generate_words(rng, 20)
    texts = [rng.choices(vocabulary, k=rng.randint(80, 120)) for _ in range(300)]
    texts += [
        rng.choices(vocabulary, k=100) + rng.choices(toxic_words, k=4)
        for _ in range(60)
    ]
    texts += [replace_random_words(rng, words, 1) for words in texts[:20]]
    texts += [
        rng.choices(vocabulary, k=100) + replace_random_words(rng, benchmark_words, 1)
        for _ in range(10)
    ]
    rows = [
        (doc_id, " ".join(words), ["a", "b", None][doc_id % 3])
        for doc_id, words in enumerate(texts)
    ]
    rows += [
        (None, "no id", "a"),
        (-1, None, "a"),
        (-2, "", "a"),
        (-3, "twice", "a"),
        (-3, "twice", "a"),
    ]
    rows += [(-4, " ".join(rng.choices(vocabulary, k=30_000)), "a")]
    labels = [(doc_id, 1, int(doc_id >= 300)) for doc_id in range(100, 345)]
    tables = {
        "documents": with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, *rows)),
        "labels": table(spark, "doc_id bigint, quality int, toxic int", *labels),
        "benchmark": table(
            spark, "item_id bigint, text string", (1, " ".join(benchmark_words))
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir):
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].columns == results[0].columns
        results.append(materialize(stage(spark, results[-1], data_dir)))
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        to_multiset(df, "doc_id") for df in results
    )

    assert raw - non_toxic == dict.fromkeys(zip(range(300, 360)), 1)
    assert non_toxic - deduplicated == dict.fromkeys(zip(range(360, 380)), 1)
    assert deduplicated - decontaminated == dict.fromkeys(zip(range(380, 390)), 1)
    assert mixed.keys() < decontaminated.keys() and sharded == mixed
    word_counts = dict(
        results[4]
        .groupBy("source")
        .agg(F.sum(regexp_count("text", lit(r"\S+"))))
        .collect()
    )
    assert [
        word_counts[source] / word_counts[None] for source in "ab"
    ] == pytest.approx([5, 2], rel=0.001)
    assert results[5].select("shard").distinct().count() == 16
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(results[5])


def test_each_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, DOCUMENT_SCHEMA), data_dir).collect() == []
