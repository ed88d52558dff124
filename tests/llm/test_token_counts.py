import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridemill.errors import InvalidInputError
from stridemill.llm import queries
from stridemill.llm.token_counts import ByteBpe, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_pandas_table,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

TOKENIZER_PATH = tokenizer_path(queries.BYTE_BPE_FILE)
FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "a",
    "aaa",
    "0",
    "...",
    "é",
    "\x1f",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.load(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def library_counts():
    reference_tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda texts: [
        len(reference_tokenizer.encode(t or "", add_special_tokens=False))
        for t in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_token_counts_match_reference_for_arbitrary_text(
    tokenizer, library_counts, texts
):
    assert tokenizer.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_token_counts_match_reference_across_unicode_planes(tokenizer, library_counts):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x34000, 23)]
    texts = [f"{chr(code_point)}'s {chr(code_point)}  x" for code_point in code_points]
    assert tokenizer.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_counts_edge_case_and_long_texts_without_truncation(
    spark, tokenizer, library_counts
):
    passage = " " + generate_text(1, 1000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 30_001,
        "".join(random.Random(1).choices("thes", k=20_000)),
        passage,
    ]
    expected = library_counts(texts)
    texts, expected = [*texts, passage * 500], [*expected, expected[-1] * 500]
    docs = with_conflicting_columns(documents(spark, texts), "n_tokens", "n_bytes")
    assert collect_sorted_tuples(count_tokens(docs, tokenizer)) == [
        (doc_id, len((text or "").encode()), expected[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark, tokenizer):
    counts_df = count_tokens(
        documents(spark, ["a", "a", None], [1, 1, None]), tokenizer
    )
    assert collect_sorted_tuples(counts_df) == [(1, 1, 1), (1, 1, 1), (None, 0, 0)]
    assert count_tokens(documents(spark, []), tokenizer).count() == 0


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(InvalidInputError):
        ByteBpe.load(tokenizer_path("word_bpe_49k.json"))


def test_token_counts_match_reference_for_sample_documents(
    spark, tiny_dir, library_counts
):
    counts = queries.document_token_counts(spark, tiny_dir).sort("doc_id").toPandas()
    assert list(counts.n_tokens) == library_counts(
        read_pandas_table(tiny_dir, "documents").text
    )
    assert list(counts.over_limit) == list(counts.n_tokens > 512)
