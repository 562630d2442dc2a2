"""Tests for the toxicity classifier chain. Synthetic toxic words are random strings, toxic only by their labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from loanstrata.llm.logistic import SparseRows, fit_logistic, sigmoid
from loanstrata.llm.queries import read_corpus_table, fit_toxicity_chain
from loanstrata.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_chain,
    load_chain,
    save_chain,
    score_toxicity,
)
from tests.builders import to_multiset, physical_plan, table
from tests.compare import sample_extract_path
from tests.llm.corpora import (
    documents,
    create_documents,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]
_RNG = random.Random(16)
PLAIN = generate_words(_RNG, 2_000)
INSULTS = generate_words(_RNG, 12)
THREATS = generate_words(_RNG, 12)


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(17), []
    for doc_id in range(1_500):
        insult, threat = (int(rng.random() < 0.1) for _ in range(2))
        words = rng.choices(PLAIN, k=rng.randint(10, 150))
        words += rng.choices(INSULTS, k=3 * insult) + rng.choices(THREATS, k=3 * threat)
        rows.append(
            (
                doc_id,
                insult,
                threat,
                insult | threat,
                " ".join(rng.sample(words, len(words))),
            )
        )
    return table(spark, f"{LABEL_SCHEMA}, text string", *rows)


@pytest.fixture(scope="module")
def chain(labelled):
    return fit_chain(labelled, labelled.where("doc_id < 1000"), CATEGORIES)


def accuracy(scored_df, category):
    return scored_df.agg(
        avg(expr(f"int(int(scores.{category} >= 0.5) = {category})"))
    ).first()[0]


def test_predicts_all_categories_on_held_out_documents(labelled, chain):
    scored_df = score_toxicity(labelled.where("doc_id >= 1000"), chain)
    assert min(accuracy(scored_df, category) for category in CATEGORIES) >= 0.99
    assert "Exchange" not in physical_plan(scored_df)


def test_chaining_improves_accuracy_for_sparsely_labelled_category(labelled):
    labels_df = labelled.where("doc_id < 1000").withColumn(
        "toxic", expr("if(doc_id < 60, toxic, NULL)")
    )
    held_out_df = labelled.where("doc_id >= 1000")

    chained_df, baseline_df = (
        score_toxicity(held_out_df, fit_chain(labelled, labels_df, categories))
        for categories in (CATEGORIES, ["toxic"])
    )

    assert accuracy(chained_df, "toxic") >= 0.98 > 0.9 > accuracy(baseline_df, "toxic")


def test_overfitted_upstream_model_gets_low_weight(labelled):
    random_labels_df = labelled.selectExpr(
        "doc_id", "int(pmod(hash(doc_id), 4) = 0) AS first", "first AS second"
    )
    unique_words_df = labelled.selectExpr("doc_id", "md5(string(doc_id)) AS text")

    chain = fit_chain(
        unique_words_df,
        random_labels_df,
        ["first", "second"],
        TrainingConfig(min_evidence=0.01),
    )

    # If trained on the first model's in-sample probabilities, the second model would give them a large weight.
    assert chain.weights[1][-1] < 1


def test_held_out_accuracy_on_sample_corpus(spark):
    docs, labels_df = (
        read_corpus_table(spark, sample_extract_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = fit_toxicity_chain(docs, labels_df.where("doc_id % 4 > 0"))

    scored_df = score_toxicity(
        docs.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), chain
    )

    # Some English documents are labelled toxic but contain none of the sample's insults.
    insult_pattern = (
        "trash|pathetic|idiot|worthless|disgusting|stupid|clown|scum|loser|moron"
    )
    assert (
        accuracy(
            scored_df.where(
                f"toxic = 1 AND (lang != 'en' OR lower(text) RLIKE '{insult_pattern}')"
            ),
            "toxic",
        )
        >= 0.93
    )
    assert accuracy(scored_df.where("toxic = 0"), "toxic") >= 0.99


def test_handles_edge_case_rows(spark, chain, tmp_path):
    save_chain(spark, chain, str(tmp_path / "chain.json"))
    toxic_text = ", ".join(INSULTS[:4]).title()
    long_text = " ".join(random.Random(18).choices(PLAIN, k=200_000))
    clean_rows = [(None, PLAIN[0]), (1, None), (2, ""), (3, "?!"), (4, long_text)]
    toxic_rows = [
        (None, toxic_text),
        (1, toxic_text),
        (1, toxic_text),
        (5, " ".join([long_text, *THREATS * 300])),
    ]
    docs = with_conflicting_columns(create_documents(spark, *clean_rows, *toxic_rows))

    filtered_df = drop_toxic(docs, load_chain(spark, str(tmp_path / "chain.json")))

    assert to_multiset(filtered_df, "doc_id", "text") == dict.fromkeys(clean_rows, 1)
    assert filtered_df.columns == docs.columns


def test_training_handles_edge_case_labels_and_respects_max_rows(spark, labelled):
    edge_cases_df = table(
        spark,
        LABEL_SCHEMA,
        (None, 1, 1, 1),
        (0, None, None, None),
        (9_999, 1, 1, 1),
        (-1, 0, 0, 0),
        (-1, 0, 0, 0),
    )
    labels_df = with_conflicting_columns(
        labelled.drop("text").union(edge_cases_df).withColumn("threat", lit(0))
    )
    docs = labelled.select("doc_id", "text").union(
        create_documents(spark, (-1, None), (-1, ""), (None, "x"))
    )

    scored_df = score_toxicity(
        labelled, fit_chain(docs, labels_df, CATEGORIES, TrainingConfig(max_rows=700))
    )

    assert accuracy(scored_df, "toxic") >= 0.98
    assert scored_df.agg(F.max("scores.threat")).first()[0] < 1e-9
    assert (
        len(fit_chain(docs, labels_df, CATEGORIES, TrainingConfig(max_rows=5)).terms)
        == 0
    )


def test_handles_empty_input(spark, chain):
    untrained_chain = fit_chain(
        documents(spark, []), table(spark, LABEL_SCHEMA), CATEGORIES
    )
    assert drop_toxic(documents(spark, [INSULTS[0]]), untrained_chain).count() == 1
    assert drop_toxic(documents(spark, []), chain).collect() == []


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(19)
    weights = np.array([1.5, -2.0, 0.0])
    features = rng.standard_normal((20_000, 3))
    labels = rng.random(20_000) < sigmoid(features @ weights)
    empty_matrix = SparseRows(*np.zeros((3, 0), int), (20_000, 0))
    assert fit_logistic(empty_matrix.widened(features), labels, 0.01) == pytest.approx(
        weights, abs=0.08
    )
