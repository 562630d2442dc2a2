import random
import re

import pytest

from loanstrata.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.builders import to_multiset
from tests.llm.corpora import (
    documents,
    create_documents,
    replace_random_words,
    brute_force_components,
    generate_words,
    with_conflicting_columns,
)

FOUR_WORD_SHINGLES = SimilarityConfig(shingle_words=4)


def shingles(text, width=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_dedup(texts):
    shingle_sets = list(map(shingles, texts))

    def is_near_duplicate(i, j):
        return shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= 80 * len(shingle_sets[i] | shingle_sets[j])

    roots = brute_force_components(range(len(texts)), is_near_duplicate)
    return {
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root): 1
        for doc_id, root in roots.items()
    }


def test_matches_brute_force(spark, either_join):
    rng = random.Random(5)
    shared_prefix = generate_words(rng, 300)
    texts = []
    for length in (12, 40, 90, 130, 200, 600, 3_000):
        words = generate_words(rng, length)
        texts += [
            replace_random_words(rng, words, rng.randint(0, length // 22 + 1))
            for _ in range(14)
        ]
        texts += [
            words[: int(length * fraction)] for fraction in (0.66, 0.79, 0.82, 0.9)
        ]
    # Add documents with a shared prefix (some are near duplicates) and a long chain of transitive matches.
    texts += [
        shared_prefix + generate_words(rng, rng.randint(5, 200)) for _ in range(40)
    ]
    chain_words = generate_words(rng, 600)
    texts += [chain_words[start : start + 200] for start in range(0, 400, 20)]
    rng.shuffle(texts)
    texts = list(map(" ".join, texts))

    assert to_multiset(
        group_near_duplicates(
            documents(spark, texts).repartition(3), FOUR_WORD_SHINGLES
        )
    ) == brute_force_dedup(texts)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    rng = random.Random(6)
    words = generate_words(rng, 103)
    long_doc = generate_words(rng, 60_000)
    texts = [None, None, "", " \t\n", "One", "oNE ", "É", "é"]
    texts += ["a b c", "a\vb\fc", "a b", "a\xa0b c", "x x x x x", "x x x x"]
    texts += [
        " ".join(words),
        " ".join(words[:83]),
        " ".join(words[21:]),
        " ".join(long_doc),
    ]
    texts += [
        " ".join(long_doc[:30_000] + generate_words(rng, 30_000)),
        " ".join(replace_random_words(rng, long_doc, 100)),
    ]

    assert to_multiset(
        group_near_duplicates(documents(spark, texts), FOUR_WORD_SHINGLES)
    ) == brute_force_dedup(texts)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a"),
        (2, "a"),
        (2, "a"),
        (3, "A"),
        (3, "b"),
        (None, "c"),
        (None, None),
        (9, "b"),
    ]
    docs = with_conflicting_columns(create_documents(spark, *rows))

    deduplicated_df = drop_near_duplicates(docs)

    assert to_multiset(deduplicated_df, "doc_id", "text") == {
        (2, "a"): 2,
        (3, "b"): 1,
        (None, "c"): 1,
        (None, None): 1,
    }
    assert deduplicated_df.columns == docs.columns


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.3, sketch_size=8)
