"""Tests that run the LLM queries against the sample corpus."""

import html
import re
from functools import reduce
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from loanstrata.llm import queries
from loanstrata.llm.statements import CONVERSATION_DIGESTS_SQL, SOURCE_TARGETS_SQL
from tests.builders import to_multiset
from tests.compare import assert_same_table, run_sql, sample_extract_path
from tests.llm.test_near_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def data_dir():
    return sample_extract_path("sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir):
    return run_sql("SELECT text FROM documents ORDER BY doc_id", data_dir)[
        "text"
    ].to_pylist()


def test_source_mix(spark):
    data_dir = sample_extract_path("sf0.01")
    mixed_df = queries.source_mix(spark, data_dir)

    assert_same_table(
        mixed_df.select("doc_id", "size", "source_size", "target"),
        run_sql(SOURCE_TARGETS_SQL, data_dir),
    )
    source_stats_df = mixed_df.groupBy("source").agg(
        F.max("target"), F.sum("taken"), collect_list("size")
    )
    for _, target, sampled_size, sizes in source_stats_df.collect():
        remainder = round(target) % sum(sizes)
        subset_sums = reduce(
            lambda acc, size: acc | {value + size for value in acc}, sizes, {0}
        )
        assert abs(sampled_size - round(target)) == min(
            abs(value - remainder) for value in subset_sums
        )


def test_near_duplicates(spark, data_dir, texts):
    assert to_multiset(queries.near_duplicates(spark, data_dir)) == brute_force_dedup(
        texts
    )


def test_shard_assignment(spark, data_dir, texts):
    expected = {
        (doc_id, len(text.encode()) + 1, crc32(text.encode())): 1
        for doc_id, text in enumerate(texts)
    }
    assert (
        to_multiset(
            queries.shard_assignment(spark, data_dir), "doc_id", "size", "text_crc32"
        )
        == expected
    )


def test_benchmark_contamination(spark, data_dir, texts):
    benchmark_items = run_sql("SELECT text FROM benchmark", data_dir)[
        "text"
    ].to_pylist()
    expected = {
        (doc_id,): 1
        for doc_id, text in enumerate(texts)
        if any(item in text for item in benchmark_items)
    }
    assert (
        expected
        and to_multiset(
            queries.benchmark_contamination(spark, data_dir).where("contaminated"),
            "doc_id",
        )
        == expected
    )


def test_conversation_digests(spark, data_dir):
    digests_df = queries.compute_conversation_digests(
        queries.read_corpus_table(spark, data_dir, "conversations")
    )
    assert_same_table(digests_df, run_sql(CONVERSATION_DIGESTS_SQL, data_dir))


def test_page_texts(spark):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    data_dir = sample_extract_path("sf0.1")
    result_df = queries.page_texts(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "pages"), "page_id"
    )
    assert [
        row.page_id
        for row in result_df.collect()
        if row.text != extract_article_text(row.html)
    ] == []


def test_stored_tokens(spark, data_dir, texts):
    tokens_df = queries.stored_tokens(spark, data_dir)
    gaps_df = tokens_df.withColumn(
        "gap", expr("start - lag(start + n_tokens, 1, 0) OVER (ORDER BY doc_id)")
    )
    assert to_multiset(gaps_df, "gap") == {(0,): len(texts)}
