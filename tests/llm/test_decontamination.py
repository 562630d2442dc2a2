import random
from itertools import combinations

import pytest

from loanstrata.llm import decontamination
from loanstrata.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    decontaminate,
)
from tests.builders import to_multiset, table
from tests.llm.corpora import (
    documents,
    create_documents,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)


def benchmark(spark, *items):
    return table(spark, "item_id bigint, text string", *items)


def brute_force_contamination(words, items):
    """Return the contaminated word positions and lowest matching item ID by checking every window at every offset."""
    positions, matched_ids = set(), set()
    for item_id, item in enumerate(items):
        length, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 1)
        windows = [
            item[start : start + length]
            for start in range(len(item) - length + 1)
            if length >= 8
        ]
        for start in range(len(words) - length + 1):
            if any(
                sum(map(str.__ne__, words[start : start + length], window))
                <= max_mismatches
                for window in windows
            ):
                positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return positions, min(matched_ids, default=None)


def test_matches_brute_force(spark, either_join, monkeypatch):
    # Shrink the filter so that it saturates, as it would for a very large benchmark.
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 1_024)
    rng = random.Random(9)
    items = [generate_words(rng, length) for length in (5, 8, 12, 13, 14, 20, 35)] + [
        ["la"] * 15
    ]

    def sample_passage():
        item = rng.choice(items)
        return replace_random_words(rng, item, rng.randint(0, len(item) // 4))[
            rng.choice([0, 0, 1, 5]) :
        ]

    texts = [
        generate_words(rng, rng.randint(0, 3))
        + sample_passage()
        + generate_words(rng, rng.randint(0, 2))
        for _ in range(150)
    ]
    texts += [
        sample_passage() + generate_words(rng, rng.randint(0, 9)) + sample_passage()
        for _ in range(50)
    ]
    benchmark_df = benchmark(spark, *enumerate(map(" ".join, items)))

    result = (
        find_benchmark_overlaps(documents(spark, map(" ".join, texts)), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )

    for row, words in zip(result, texts, strict=True):
        positions, item_id = brute_force_contamination(words, items)
        assert [
            position for span in row.overlaps for position in range(*span)
        ] == sorted(positions)
        assert (row.contaminated, row.overlap_words, row.item_id) == (
            bool(positions),
            len(positions),
            item_id,
        )
    assert 50 < sum(row.contaminated for row in result) < 150


def test_matches_with_two_substitutions_but_not_three(spark):
    item = generate_words(random.Random(10), 13)
    cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in cases
    ]

    result = find_benchmark_overlaps(
        documents(spark, texts), benchmark(spark, (1, " ".join(item)))
    ).orderBy("doc_id")

    assert [row.contaminated for row in result.collect()] == [
        len(positions) == 2 for positions in cases
    ]


def test_short_items_match_with_one_substitution_but_not_two(spark):
    rng = random.Random(13)
    items = [generate_words(rng, length) for length in range(8, 13)]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        for positions in (
            positions
            for count in range(3)
            for positions in combinations(range(len(item)), count)
        ):
            edited = [
                "other" if i in positions else word for i, word in enumerate(item)
            ]
            texts += [edited, generate_words(rng, 9) + edited + generate_words(rng, 9)]
            expected += [(item_id, len(item)) if len(positions) < 2 else (None, 0)] * 2
    benchmark_df = benchmark(spark, *enumerate(map(" ".join, items)))

    result = find_benchmark_overlaps(
        documents(spark, map(" ".join, texts)), benchmark_df
    ).orderBy("doc_id")

    assert [(row.item_id, row.overlap_words) for row in result.collect()] == expected


def test_handles_edge_case_rows(spark):
    # Synthetic benchmark items.
    question = (
        "Which of the seven élan rivers runs north, past the old mill and into Lake 9?"
    )
    cjk_text = "这条河从老磨坊旁边向北流进第九个湖"
    benchmark_df = benchmark(
        spark, (None, question), (1, None), (2, ""), (3, cjk_text), (3, cjk_text)
    )
    filler = " ".join(generate_words(random.Random(11), 200_000))
    clean = [
        (None, "harmless"),
        (1, None),
        (2, ""),
        (3, question[:40]),
        (4, question[40:]),
        (5, filler),
        (6, "?!"),
    ]
    contaminated = [
        (None, question),
        (3, question.upper().replace(" ", " -\n")),
        (7, f"{filler} {question}"),
    ]
    docs = with_conflicting_columns(
        create_documents(
            spark, *clean, *contaminated, *[(8, f"他说：{cjk_text}。")] * 2
        )
    )

    result = decontaminate(docs, with_conflicting_columns(benchmark_df))

    assert to_multiset(result, "doc_id", "text") == dict.fromkeys(clean, 1)
    assert result.columns == docs.columns


def test_handles_empty_inputs(spark):
    text = " ".join(generate_words(random.Random(12), 20))
    assert (
        decontaminate(documents(spark, []), benchmark(spark, (1, text))).collect() == []
    )
    assert decontaminate(documents(spark, [text]), benchmark(spark)).count() == 1


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask finds"):
        SpacedSeeds(substitutions=3)
