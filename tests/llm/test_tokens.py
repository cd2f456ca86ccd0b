from pathlib import Path

import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer, models

from hashmark.llm.bpe import decode_documents, encode_documents
from hashmark.llm.token_counts import count_tokens
from hashmark.llm.vocabularies import SPLIT_PATTERN, parse_ranks, vocabulary_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, measured, to_sorted_rows

MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
# Every 37th Unicode code point (excluding surrogates), interleaved with whitespace, letters, digits and contractions.
ALL_SCRIPTS_TEXT = "".join(
    chr(code_point) + ("a", " ", "'s", "1", " b ", "\n ", "")[code_point % 7]
    for code_point in range(1, 0x33000, 37)
    if not 0xD800 <= code_point < 0xE000
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    ALL_SCRIPTS_TEXT,
    generate_text(0, 40_000),
    *(generate_text(seed, 50) for seed in range(1, 30)),
]


def load_reference_encoder(name):
    path = vocabulary_path(name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    ranks = parse_ranks(Path(path).read_bytes())
    return Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    ("name", "block_bytes"),
    [(MULTILINGUAL, 1), (MULTILINGUAL, 1 << 23), ("byte_bpe_50k.tiktoken", 900)],
)
def test_token_ids_match_reference_encoder_and_round_trip(spark, name, block_bytes):
    path = vocabulary_path(name)
    encode = load_reference_encoder(name)
    result = decode_documents(
        encode_documents(documents(spark, TEXTS).repartition(3), path, block_bytes),
        path,
    )
    assert to_sorted_rows(result) == [
        (n, encode(text or ""), (text or "").encode()) for n, text in enumerate(TEXTS)
    ]


def test_encoding_does_not_shuffle_positions_or_leave_catalog_tables(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    encoded = encode_documents(
        documents(spark, ["hot"] * 1000).coalesce(2), vocabulary_path(MULTILINGUAL)
    )
    with measured(spark) as metrics:
        assert len(encoded.collect()) == 1000
    # Each of the two blocks shuffles one row for its only distinct word and one for that word's token IDs.
    assert metrics["shuffled"] == 4 and spark.catalog.listTables() == []


def test_bucket_count_does_not_grow_with_repeated_text(spark):
    text = " ".join(map(str, range(10_000)))
    shuffled_rows_per_block = []
    for n_blocks in (2, 10):
        encoded = encode_documents(
            documents(spark, [text] * n_blocks), vocabulary_path(MULTILINGUAL), 1, 500
        )
        with measured(spark) as metrics:
            assert [row.ids for row in encoded.collect()] == [
                load_reference_encoder(MULTILINGUAL)(text)
            ] * n_blocks
        shuffled_rows_per_block.append(metrics["shuffled"] / n_blocks)
    # Each block sends its words to about 20 buckets, whose results are merged before being shuffled back.
    assert shuffled_rows_per_block == [pytest.approx(20, rel=0.4)] * 2


def test_rows_with_duplicate_or_null_doc_ids_are_encoded_independently(spark):
    rows = [(None, "c"), (1, "a"), (1, "a"), (1, "b b")]
    encoded = encode_documents(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        vocabulary_path(MULTILINGUAL),
    )
    assert to_sorted_rows(encoded) == [
        (doc_id, load_reference_encoder(MULTILINGUAL)(text)) for doc_id, text in rows
    ]


def test_decoding_accepts_null_ids_and_rejects_unknown_tokens(spark):
    path = vocabulary_path(MULTILINGUAL)
    encoded = make_df(spark, "ids array<long>", [(None,), ([],), ([64, 64],)])
    assert to_sorted_rows(decode_documents(encoded, path), "decoded") == [
        (b"",),
        (b"",),
        (b"aa",),
    ]
    with pytest.raises(PythonException, match="no token 70000"):
        decode_documents(
            make_df(spark, "ids array<int>", [([1, 70_000],)]), path
        ).collect()


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 20])
@pytest.mark.parametrize(
    "name",
    ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model", MULTILINGUAL],
)
def test_chunked_token_counts_match_reference_on_full_texts(
    spark, set_conf, name, remembered_bytes
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    encode = load_reference_encoder(name)
    docs = with_conflicting_columns(documents(spark, TEXTS))
    token_counts = count_tokens(
        docs.union(docs.limit(1)), vocabulary_path(name), remembered_bytes
    )
    expected = [
        (n, len((text or "").encode()), len(encode(text or "")), "mine")
        for n, text in enumerate(TEXTS)
    ]
    assert to_sorted_rows(token_counts, "doc_id", "n_bytes", "n_tokens", "ids") == [
        expected[0],
        *expected,
    ]


def test_rejects_tokenizer_without_safe_boundaries_or_with_unknown_format(
    spark, tmp_path
):
    path = str(tmp_path / "whole_texts.json")
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(path)
    with pytest.raises(ValueError, match="cut between words"):
        count_tokens(documents(spark, []), path)
    with pytest.raises(ValueError, match="ending in"):
        count_tokens(documents(spark, []), "vocabulary.txt")
