from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from hooplake.llm import queries, token_counts, tokenization
from hooplake.llm.execution import cache_per_worker, text_bytes
from hooplake.llm.token_counts import count_tokens
from hooplake.llm.tokenization import Encoder, read_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    library_encoder,
    random_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, executed_plan

TOKENIZERS = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("ab Zs'.,!\n\r\t1é▁́ \u0085　Σ<>|"), max_size=24
)


@pytest.fixture(scope="module", params=TOKENIZERS)
def encoders(request):
    return Encoder(*read_tokenizer_file(request.param)), library_encoder(request.param)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array([text or "" for text in texts], pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=12), max_size=6))
def test_pretokenization_preserves_token_ids(encoders, texts):
    encoder, reference_encoder = encoders
    assert encoder.cuts_texts
    assert encode_texts(encoder, texts) == list(map(reference_encoder, texts))


def test_cache_respects_size_limit(encoders, monkeypatch):
    monkeypatch.setattr(tokenization, "CACHE_ENTRIES", 100)
    encoder, reference_encoder = encoders
    texts = [*EDGE_CASE_TEXTS, random_text(1, 2_000)]
    assert (
        encode_texts(encoder, texts)
        == encode_texts(encoder, texts)
        == list(map(reference_encoder, texts))
    )
    assert len(encoder._cache) <= 100


def test_encoder_skips_pretokenization_when_it_would_change_token_ids():
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file("byte_bpe_50k.json")[1])
    tokenizer.normalizer = normalizers.Prepend("#")
    encoder = Encoder("marked.json", tokenizer.to_str().encode())
    assert not encoder.cuts_texts
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == [
        tokenizer.encode(text or "").ids for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    "tokenizer, options",
    [
        (TOKENIZERS[0], {}),
        (TOKENIZERS[0], {"sample_bytes": 0}),
        (TOKENIZERS[1], {"table_bits": 2}),
        (TOKENIZERS[2], {}),
    ],
)
def test_counts_match_reference_tokenizer_for_every_lookup_tier(
    spark, tokenizer, options
):
    sixteen_byte_boundary_text = " abcdefghijklmno abcdefghijklmn abcdefghijklmnopq" * 3
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, sixteen_byte_boundary_text, random_text(2, 40_000)]
        )
    ) * 2 + [(None, "no id")]
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows), "n_tokens"), tokenizer, **options
    )
    expected = [
        (doc_id, "clash", len(library_encoder(tokenizer)(text)))
        for doc_id, text in rows
    ]
    assert_rows(counts_df.select("doc_id", "row", "n_tokens"), expected)


def test_frequent_pretokens_hit_lookup_table(spark):
    tokenizer_file = read_tokenizer_file(TOKENIZERS[0])
    texts_df = table(spark, [(1, "the cat sat " * 9 + "once")])
    texts_df = texts_df.select(text_bytes("text").alias("text"))
    pretoken_table = token_counts._build_pretoken_table(
        texts_df, cache_per_worker(spark, Encoder, *tokenizer_file), 12, 1 << 20
    )
    encoder = Encoder(*tokenizer_file)
    counts = token_counts._count_batch_tokens(
        pa.array(["the cat sat once"]), pretoken_table, encoder
    )
    assert np.array_equal(counts, [4]) and list(encoder._cache) == [b" once"]


def test_count_tokens_handles_empty_input(spark):
    assert count_tokens(table(spark, []), TOKENIZERS[0]).collect() == []


def test_query_counts_tokens_for_all_documents_without_shuffle(spark, data_dir):
    counts_df = queries.document_token_counts(spark, data_dir)
    assert "Exchange" not in executed_plan(counts_df)
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), num_tokens, num_tokens > 4096)
        for doc in read_rows(data_dir)
        for num_tokens in [len(library_encoder(TOKENIZERS[0])(doc["text"]))]
    ]
    assert_rows(counts_df, expected)
