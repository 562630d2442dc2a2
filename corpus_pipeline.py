"""Training corpus pipeline: toxicity filtering, deduplication, decontamination, source mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` Parquet tables. Every stage except the last preserves its input columns, regardless of their
names, and all stages accept an empty DataFrame. Text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from loanstrata.llm.decontamination import decontaminate
from loanstrata.llm.mixing import assign_round_robin_weights, mix, word_count
from loanstrata.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from loanstrata.llm.queries import (
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    fit_toxicity_chain,
)
from loanstrata.llm.sharding import assign_shards
from loanstrata.llm.toxicity import drop_toxic
from loanstrata.sources.scratch import materialized, scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled documents and drop documents classified as toxic.

    Rows are classified by text, regardless of id. Rows with null or empty text are kept. If no document is
    labelled toxic, all rows are kept.
    """
    return drop_toxic(
        docs,
        fit_toxicity_chain(docs, read_corpus_table(spark, sf_dir, "labels")),
        ["toxic"],
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id per near-duplicate cluster (5-word shingles, Jaccard similarity >= 0.8).

    Documents with no words are always kept. All rows tied for the lowest id are kept, and null ids sort last.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 13-gram with a benchmark item, allowing up to two mismatched words.

    Items of 8 to 12 words are matched in full, allowing one mismatch. Rows are matched by text, regardless
    of id. Rows with null or empty text are kept.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, using the input word count as the budget.

    A row appears at most three times and keeps its id. A null source forms its own group, null text counts as
    zero words, and existing duplicates are counted individually.
    """
    return mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), word_count("text")
    )


def assign_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and position, balancing the shards by size in bytes.

    Duplicate rows are placed consecutively in the same shard. Null text counts as zero bytes.
    """
    return assign_shards(docs, NUM_SHARDS, scratch_path(spark, "slot-map"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage reads the previous stage's Parquet output."""

    @materialized
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        # Nesting the calls releases each stage's output as soon as the next stage is materialized.
        *upstream_stages, (_, last_stage) = stages
        return last_stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(read_corpus_table(spark, sf_dir, "documents"), STAGES)
