import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from pricewright.llm.token_counts import TokenCounter, count_tokens
from tests.llm.prose import DOCS_SCHEMA, EDGE_CASE_DOCS, TextGenerator

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "<|endoftext|>",
    "<|",
    "'s",
    "'",
    "ll",
]
TEXT_FRAGMENTS += [
    "the",
    "The",
    "é",
    "é",
    "42",
    "²",
    "...",
    "日本",
    "😀",
    "\x00",
    "à",
    "í",
    "×",
    "÷",
    "ÿ",
    ",",
    "t",
]


@pytest.fixture(scope="module")
def path():
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter.from_file(path)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_reference_tokenizer(counter, library_count, texts):
    assert counter.count(pa.array(texts))["n_tokens"].tolist() == [
        library_count(text) for text in texts
    ]


def test_handles_edge_case_rows(make_frame, path, library_count):
    rows = [
        *EDGE_CASE_DOCS,
        (1, TextGenerator(10).text(50_000)),
        (2, "end  <|endoftext|> start "),
    ]
    result = count_tokens(
        make_frame(rows, DOCS_SCHEMA).withColumn("n_tokens", F.lit("mine")), path
    ).collect()
    assert [
        (row.doc_id, row.n_bytes, row.n_tokens) for row in sorted(result, key=str)
    ] == [
        (row.doc_id, len((row.text or "").encode()), library_count(row.text))
        for row in sorted(result, key=str)
    ]
    assert len(result) == len(rows)
    assert count_tokens(make_frame([], DOCS_SCHEMA), path).collect() == []


def test_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    counter = TokenCounter.from_file(tmp_path / "tokenizer.json")
    assert counter.whole_tokens == set(vocabulary) - {"abc"}
    assert counter.count(pa.array(["abc", "ab"]))["n_tokens"].tolist() == [2, 1]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
