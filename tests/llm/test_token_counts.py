"""Compare word-by-word encoding and chunked token counts with full-text tokenization."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockwright.llm.queries import (
    COUNTING_VOCABULARY,
    PACKING_VOCABULARY,
    token_counts,
)
from stockwright.llm.token_counts import count_tokens
from stockwright.llm.tokenizing import ID_TYPE, Encoder, tokenizer_file
from tests.comparison import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

VOCABULARIES = [COUNTING_VOCABULARY, PACKING_VOCABULARY]
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff\x00.,'!7aZé\u0301Σİ中😀",
    " ",
    " ",
]
TEXT_FRAGMENTS += [
    "word",
    "'ll",
    "'s",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|endof",
    "\n\n",
    "...",
]


def generate_edge_case_text(seed: int, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=num_fragments))


def reference_token_ids(vocabulary: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(vocabulary)))
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_word_by_word_encoding_matches_full_text_encoding(vocabulary):
    texts = [generate_edge_case_text(seed, seed % 30) for seed in range(6000)]
    encoder = Encoder(tokenizer_file(vocabulary), word_by_word=True)
    for batch_slice in (slice(0, 1), slice(0, 4000), slice(2000, 6000)):
        encoded = encoder.encode(pa.array(texts)[batch_slice]).to_pylist()
        token_ids = [np.frombuffer(buffer, ID_TYPE).tolist() for buffer in encoded]
        assert token_ids == reference_token_ids(vocabulary, texts[batch_slice])


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_chunked_counts_match_full_text_counts(spark, vocabulary):
    rows = [
        (seed, generate_edge_case_text(seed, 400)) for seed in range(150)
    ] + EDGE_CASE_DOCS
    rows += [(n, "a " * (n // 2) + "a" * (n % 2)) for n in range(195, 265)]
    rows += [(None, generate_text(1, 500))] * 2
    docs_df = with_clashing_columns(documents(spark, rows))
    counts_df = count_tokens(docs_df, Encoder(tokenizer_file(vocabulary)), 100, 56)
    token_ids = reference_token_ids(vocabulary, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, token_ids)
    ]
    assert to_multiset(counts_df.drop("n_chunks")) == to_multiset(expected)


def test_overlaps_widen_only_where_alignment_fails(spark):
    texts = ["word " * 2000, "word " * 1000 + "x" * 300 + " word" * 940, "ab" * 1500]
    encoder = Encoder(tokenizer_file(COUNTING_VOCABULARY))
    counts = sorted(
        count_tokens(
            documents(spark, list(enumerate(texts))), encoder, 100, 50
        ).collect()
    )
    assert [row.n_tokens for row in counts] == list(
        map(len, reference_token_ids(COUNTING_VOCABULARY, texts))
    )
    assert [row.n_chunks for row in counts] == [100, 24, 1]
    assert count_tokens(documents(spark, []), encoder).isEmpty()


def test_sample_token_counts_match_reference(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    counts = map(
        len, reference_token_ids(COUNTING_VOCABULARY, [text for _, text in rows])
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(rows, counts)
    ]
    assert to_multiset(token_counts(spark, sample_dir).drop("n_chunks")) == to_multiset(
        expected
    )
