import random
from decimal import Decimal
from fractions import Fraction

import pytest
import regex

from loanstrata.llm import line_dedup
from loanstrata.llm.line_dedup import dedup_lines
from loanstrata.sources import scratch
from tests.builders import to_multiset, physical_plan, table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    create_documents,
    replace_random_words,
    brute_force_components,
    generate_words,
    with_conflicting_columns,
)


def tokenize_line(line):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def brute_force_dedup(texts, similarity=0.8):
    lines = list(
        dict.fromkeys(
            filter(
                None,
                (tokenize_line(line) for text in texts for line in text.split("\n")),
            )
        )
    )
    max_ratio = 1 - Fraction(str(similarity))

    def is_linked(left, right):
        return not set(left).isdisjoint(right) and edit_distance(
            left, right
        ) <= max_ratio * max(len(left), len(right))

    components = brute_force_components(lines, is_linked)
    seen = set()
    deduped_docs = []
    for text in texts:
        deduped_docs.append([])
        for line in text.split("\n"):
            if (
                component := components.get(tokenize_line(line))
            ) is None or component not in seen:
                deduped_docs[-1].append(line)
                seen.add(component)
    return ["\n".join(lines) for lines in deduped_docs]


def count_shuffled_rows(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_matches_brute_force(spark, either_join):
    rng = random.Random(2)
    originals = [generate_words(rng, rng.randint(1, 40)) for _ in range(25)]

    def sample_line():
        words = rng.choice(originals)
        edited = replace_random_words(
            rng, words, min(rng.choice([0, 1, 1, 2, 4, 7]), len(words))
        )
        return rng.choice([" ", ", ", "\t"]).join(
            edited[rng.randint(0, 1) :]
        ) + rng.choice(["", ".", "\r"])

    texts = [
        "\n".join(sample_line() for _ in range(rng.randint(1, 8))) for _ in range(70)
    ]

    result = (
        dedup_lines(documents(spark, texts).repartition(3)).orderBy("doc_id").collect()
    )

    assert [row.text for row in result] == brute_force_dedup(texts)
    assert [row.n_lines for row in result] == [text.count("\n") + 1 for text in texts]


def test_removes_all_near_duplicates_without_false_positives(spark):
    rng = random.Random(3)
    originals = [generate_words(rng, 100) for _ in range(100)]
    duplicate_cluster = [replace_random_words(rng, originals[0], 1) for _ in range(400)]
    texts = [
        *originals,
        *(replace_random_words(rng, words, 1) for words in originals),
        *duplicate_cluster,
    ]

    removed = [
        row.n_removed
        for row in dedup_lines(documents(spark, map(" ".join, texts)))
        .orderBy("doc_id")
        .collect()
    ]

    assert sum(removed[:100]) == 0
    assert sum(removed[100:200]) == 100
    assert sum(removed[200:]) == 400


@pytest.mark.parametrize("similarity", [0.4, 0.6, 0.8, 1])
def test_matches_brute_force_near_similarity_threshold(spark, similarity):
    rng, lines = random.Random(5), []
    for length in [*range(1, 32), 50, 100] * 4:
        words = generate_words(rng, length)
        lines.append(list(words))
        n_edits = min(round(length * (1 - similarity)) + rng.randint(0, 1), length)
        # Evenly spaced long words break the most n-grams, and the n-grams containing them sort first.
        for i in reversed(range(n_edits)):
            position = (2 * i + 1) * length // (2 * n_edits)
            n_deleted, n_inserted = rng.choice([(1, 1), (1, 1), (1, 0), (0, 1)])
            words[position : position + n_deleted] = [
                "".join(generate_words(rng, 4))
            ] * n_inserted
        lines.append(words)
    texts = list(map(" ".join, lines))

    result = (
        dedup_lines(documents(spark, texts), similarity).orderBy("doc_id").collect()
    )

    assert [row.text for row in result] == brute_force_dedup(texts, similarity)


def test_matches_brute_force_when_many_lines_share_a_passage(spark):
    rng = random.Random(6)
    passage = generate_words(rng, 10)
    vocabulary = generate_words(rng, 8)
    texts = [
        " ".join(passage + rng.choices(vocabulary, k=rng.randint(4, 12)))
        for _ in range(150)
    ]

    result = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()

    assert [row.text for row in result] == brute_force_dedup(texts)


def test_scratch_usage_is_bounded_when_unrelated_lines_share_phrases(
    spark, monkeypatch
):
    rng = random.Random(7)
    phrases = [generate_words(rng, 4) for _ in range(1_000)]
    originals = [
        [word for phrase in rng.sample(phrases, 20) for word in phrase]
        for _ in range(1_000)
    ]
    texts = list(
        map(
            " ".join,
            [
                *originals,
                *(replace_random_words(rng, words, 16) for words in originals[:20]),
            ],
        )
    )
    scratch_dir = scratch._get_application_dir(spark)
    original_store = scratch._stored
    sizes = [scratch_dir.usage()[1]]

    def store_and_measure(df, path):
        stored_df = original_store(df, path)
        sizes.append(scratch_dir.usage()[1])
        return stored_df

    monkeypatch.setattr(scratch, "_stored", store_and_measure)

    result = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()

    assert [row.text for row in result] == texts[:1_000] + [""] * 20
    assert max(sizes) - sizes[0] < 1.5 * sum(map(len, texts))


def test_finds_all_duplicates_with_long_posting_lists_repeated_words_and_multiple_batches(
    spark, monkeypatch
):
    monkeypatch.setattr("loanstrata.llm.line_dedup._SKETCHED_LIST", 12)
    monkeypatch.setattr("loanstrata.llm.line_dedup._LEAST_POSTINGS_PER_TURN", 100)
    rng = random.Random(8)
    originals = [
        generate_words(rng, rng.randint(2, 12)) * rng.randint(1, 4) for _ in range(25)
    ]
    lines = (rng.choice(originals) for _ in range(150))
    texts = [
        " ".join(replace_random_words(rng, words, rng.randint(0, len(words) // 4)))
        for words in lines
    ]

    result = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()

    assert [row.text for row in result] == brute_force_dedup(texts)


def test_avoids_all_pairs_comparison_when_longer_line_quotes_near_duplicates(
    spark, monkeypatch
):
    rng = random.Random(9)
    pair_counts = []
    original_compare = line_dedup._similar_pairs
    passage = generate_words(rng, 40)
    quoting_lines = [
        passage + list("abcdefghijklmnopqrstuvwxyz") * 2 + [suffix] for suffix in "12"
    ]
    texts = list(
        map(
            " ".join,
            [*quoting_lines, *(passage + generate_words(rng, 2) for _ in range(200))],
        )
    )

    def count_and_compare(lines, similarity, pairs):
        pair_counts.append(pairs.count())
        return original_compare(lines, similarity, pairs)

    monkeypatch.setattr(line_dedup, "_similar_pairs", count_and_compare)

    result = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()

    assert [row.text for row in result if row.text] == [texts[0], texts[2]]
    assert sum(pair_counts) < 5 * len(texts)


def test_short_common_passage_creates_no_postings(spark, monkeypatch):
    rng = random.Random(10)
    node_counts = []
    original_filter = line_dedup._plausible_postings
    passage = ["".join(generate_words(rng, 4)) for _ in range(8)]
    originals = [
        generate_words(rng, 26) + passage + generate_words(rng, 26) for _ in range(300)
    ]
    texts = list(
        map(
            " ".join,
            [
                *originals,
                *(replace_random_words(rng, words, 12) for words in originals[:5]),
            ],
        )
    )

    def count_and_filter(sketches, postings):
        node_counts.append(postings.select("node").distinct().count())
        return original_filter(sketches, postings)

    monkeypatch.setattr(line_dedup, "_plausible_postings", count_and_filter)

    result = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()

    assert [row.text for row in result] == texts[:300] + [""] * 5
    assert sum(node_counts) == 10


def test_avoids_shuffling_one_row_per_ngram(spark, monkeypatch):
    rng = random.Random(13)
    shuffled_row_counts = []
    original_store = scratch._stored
    originals = [generate_words(rng, 100) for _ in range(500)]
    texts = map(
        " ".join,
        [
            *originals,
            *(replace_random_words(rng, words, 20) for words in originals[:5]),
        ],
    )
    lines = line_dedup._get_distinct_lines(
        documents(spark, texts).withColumnRenamed("doc_id", "key")
    )

    def count_and_store(df, path):
        df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_stored", count_and_store)

    postings = line_dedup._rarest_grams(lines, Decimal("0.8"))

    assert postings.select("node").distinct().count() == 10
    assert 0 < sum(shuffled_row_counts) < sum(map(len, originals)) / 10


def test_line_shares_no_postings_with_much_longer_line_containing_it(spark):
    rng = random.Random(14)
    originals = [generate_words(rng, 20) for _ in range(50)]
    texts = map(
        " ".join,
        [*originals, *(words + generate_words(rng, 20) for words in originals)],
    )
    lines = line_dedup._get_distinct_lines(
        documents(spark, texts).withColumnRenamed("doc_id", "key")
    )

    assert line_dedup._rarest_grams(lines, Decimal("0.8")).isEmpty()


def test_finds_all_duplicates_with_unequal_lengths_skewed_ngrams_and_many_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("loanstrata.llm.line_dedup._GRAMS_PER_TASK", 1_000)
    rng = random.Random(15)
    original_conf = spark.conf.getAll
    # Synthetic keyword spam.
    spam = ["first", *["sale"] * 1_498, "last"]
    originals = [spam, *(generate_words(rng, size) for size in range(5, 305, 5))]
    shortest_similar = [words[1 : 1 + len(words) * 4 // 5] for words in originals]
    texts = list(map(" ".join, [*originals, *shortest_similar]))

    result = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()

    assert [row.text for row in result] == texts[: len(originals)] + [""] * len(
        originals
    )
    assert spark.conf.getAll == original_conf


def test_lines_that_differ_in_repeated_words_are_not_compared(spark, monkeypatch):
    rng = random.Random(12)
    pair_counts = []
    original_compare = line_dedup._similar_pairs
    common_prefix = generate_words(rng, 2)
    originals = [common_prefix + generate_words(rng, 4) for _ in range(25)]
    lines = [*originals, originals[0][:5] + generate_words(rng, 1)]
    # Synthetic keyword spam.
    texts = [" ".join(word for word in words for _ in range(100)) for words in lines]

    def count_and_compare(lines, similarity, pairs):
        pair_counts.append(pairs.count())
        return original_compare(lines, similarity, pairs)

    monkeypatch.setattr(line_dedup, "_similar_pairs", count_and_compare)

    result = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()

    assert [row.text for row in result] == [*texts[:25], ""]
    assert sum(pair_counts) == 1


def test_repetitive_lines_materialize_at_most_one_row_per_distinct_word(
    spark, monkeypatch
):
    rng = random.Random(11)
    word_row_counts = []
    original_store = scratch._stored
    common_prefix = generate_words(rng, 2)
    originals = [common_prefix + generate_words(rng, 4) for _ in range(40)]
    lines = [
        *originals,
        *(
            replace_random_words(rng, words, 1 + i % 2)
            for i, words in enumerate(originals[:12])
        ),
    ]
    # Synthetic keyword spam.
    texts = [
        " ".join(word for word in words for _ in range(8)) + " now" for words in lines
    ]

    def store_and_count(df, path):
        stored_df = original_store(df, path)
        if "edits" in stored_df.columns:
            word_row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_stored", store_and_count)

    result = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()

    assert [row.text for row in result] == brute_force_dedup(texts)
    assert (
        0 < sum(word_row_counts) <= sum(len(set(tokenize_line(text))) for text in texts)
    )


def test_tokenization_treats_all_separators_equally(spark):
    words = ["Größe", "3½", "AÑO", "µm", "straße"]
    separators = [
        " ",
        ", ",
        ".",
        "\t",
        "_",
        "\N{NO-BREAK SPACE}",
        "\N{MULTIPLICATION SIGN}",
        " \N{EM DASH} ",
    ]
    texts = [*(separator.join(words) for separator in separators), "".join(words)]

    result = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()

    assert [row.text for row in result if row.text] == [texts[0], texts[-1]]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_handles_edge_case_rows(spark):
    long_line = " ".join(generate_words(random.Random(4), 30_000))
    docs = create_documents(
        spark,
        (None, "Shared line\nonly here"),
        (1, "shared LINE!\n\n---\nshared line\n"),
        (2, None),
        (3, ""),
        (4, "twice\nShared line"),
        (4, "twice\nShared line"),
        (5, "twice"),
        (6, f"{long_line}\n{long_line}"),
        (7, "again\n" * 20_000),
    )

    result = dedup_lines(with_conflicting_columns(docs))

    assert to_multiset(result, "doc_id", "text", "n_lines", "n_removed") == {
        (None, "only here", 2, 1): 1,
        (1, "shared LINE!\n\n---\n", 5, 1): 1,
        (2, None, 0, 0): 1,
        (3, "", 1, 0): 1,
        (4, "twice", 2, 1): 2,
        (5, "", 1, 1): 1,
        (6, long_line, 2, 1): 1,
        (7, "again\n", 20_001, 19_999): 1,
    }
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_removed",
    ]
    assert "Python" not in physical_plan(result)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0, 1.1])
def test_rejects_out_of_range_similarity(spark, similarity):
    with pytest.raises(ValueError, match="above 0 and at most 1"):
        dedup_lines(documents(spark, []), similarity)
