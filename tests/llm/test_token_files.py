import os
import random
import struct
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from loanstrata.llm import token_files
from loanstrata.llm.token_files import Encoder, ids_checksum, read_tokens, write_tokens
from tests.builders import physical_plan
from tests.llm.corpora import (
    documents,
    create_documents,
    generate_words,
    with_conflicting_columns,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\0\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}~İ.,?!",
        "Re",
        "ll",
        "'s",
        "ΑΣ",
        "<|endoftext|>",
        "12",
    ]
)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 2_000)
    tokenizer_json = Path(tokenizer_file(name)).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    assert encoder.goes_by_word == (name == BY_WORD)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join), max_size=4
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
            == expected
        )

    assert_token_ids_match()


def test_round_trip_with_edge_case_rows(spark, tmp_path):
    rng = random.Random(15)
    rows = [
        (-5, None),
        (-1, ""),
        (0, " \n"),
        (1, "twice"),
        (1, "twice"),
        (2, " ".join(generate_words(rng, 100_000))),
    ]
    rows += [
        (doc_id, " ".join(generate_words(rng, doc_id % 9)))
        for doc_id in range(3, 900, 3)
    ] + [(None, "no id")]
    docs = with_conflicting_columns(
        create_documents(spark, *rng.sample(rows, len(rows)))
    )

    write_tokens(docs, str(tmp_path), tokenizer_file(BY_WORD), end_id=2)

    tokenizer = Tokenizer.from_file(tokenizer_file(BY_WORD))
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            token_ids,
            crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for (doc_id, _), token_ids, start in zip(
            rows, sequences, accumulate(map(len, sequences), initial=0), strict=False
        )
    ]
    tokens_df = read_tokens(spark, str(tmp_path)).withColumn(
        "checksum", ids_checksum("ids")
    )
    assert tokens_df.orderBy("start").collect() == expected


def test_orc_files_are_sorted_striped_and_indexed(spark, tmp_path):
    docs = spark.range(60_000).selectExpr(
        "id * 7919 % 60000 * 2 doc_id", "repeat(concat(id % 997, ' '), 40) text"
    )

    write_tokens(
        docs, str(tmp_path), tokenizer_file(BY_WORD), end_id=2, stripe_bytes=1 << 16
    )

    files = [orc.ORCFile(path) for path in sorted((tmp_path / "tokens").glob("*.orc"))]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(0, 120_000, 2))
    assert all(
        file.file_version == "0.12"
        and file.row_index_stride == 1_000
        and file.nstripes > 1
        for file in files
    )
    assert "EqualTo(doc_id,5000)" in physical_plan(
        read_tokens(spark, str(tmp_path)).where("doc_id = 5000")
    )

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(tmp_path / "tokens")).where(
            f"doc_id = {doc_id}"
        )
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The missing odd ID is within a row group's min/max range, so only the Bloom filter can prune that group.
    assert (count_scanned_rows(5_000), count_scanned_rows(5_001)) == (1_000, 0)


def test_handles_empty_input(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), tokenizer_file(BY_WORD), end_id=2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
