"""Test both substring deduplication operators against brute-force reference implementations."""

import math
from collections import Counter
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewright.llm import repeats
from pricewright.llm.arrays import sizes_to_offsets
from pricewright.llm.fm_index import FmIndex
from pricewright.llm.substring_dedup import remove_seen_passages
from pricewright.llm.suffix_dedup import remove_repeated_passages, find_tied_suffixes
from pricewright.llm.tokens import Bytes
from tests.llm.prose import DOCS_SCHEMA, EDGE_CASE_DOCS, TextGenerator, words_of


def sliding_windows(tokens, size):
    return [tokens[start : start + size] for start in range(len(tokens) - size + 1)]


def outcome(tokens, window_size, is_duplicate):
    """Remove duplicate windows and return the token count, removed count, maximal removed spans and kept tokens."""
    removed_mask = [False] * len(tokens)
    for start, window in enumerate(sliding_windows(tokens, window_size)):
        if is_duplicate(window):
            removed_mask[start : start + window_size] = [True] * window_size
    runs = [
        list(indices)
        for is_removed, indices in groupby(range(len(tokens)), removed_mask.__getitem__)
        if is_removed
    ]
    kept_tokens = tuple(
        token
        for token, is_removed in zip(tokens, removed_mask, strict=True)
        if not is_removed
    )
    return (
        len(tokens),
        sum(removed_mask),
        tuple((run[0], run[-1] + 1) for run in runs),
        kept_tokens,
    )


def expected_keep_first_results(rows, window_size):
    first_seen = {}
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, tuple(words_of(text)))
        for doc_id, text in rows
    ]
    for _, sort_key, words in docs:
        for window in sliding_windows(words, window_size):
            first_seen[window] = min(sort_key, first_seen.get(window, sort_key))
    return Counter(
        (
            doc_id,
            *outcome(
                words,
                window_size,
                lambda window, sort_key=sort_key: first_seen[window] < sort_key,
            ),
        )
        for doc_id, sort_key, words in docs
    )


def expected_remove_all_results(rows, window_size, tokenize):
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(tokenize(text or ""), window_size)
    )
    return Counter(
        (
            doc_id,
            *outcome(
                tokenize(text or ""), window_size, lambda window: counts[window] > 1
            ),
        )
        for doc_id, text in rows
    )


def found(df, tokenize):
    return Counter(
        (
            row.doc_id,
            row.n_tokens,
            row.n_removed,
            tuple(map(tuple, row.removed)),
            tuple(tokenize(row.kept)),
        )
        for row in df.collect()
    )


@pytest.fixture(scope="module")
def corpus():
    generator = TextGenerator(1)
    passage = generator.text(90)
    line = generator.text(10)
    long_text = generator.text(40_000)
    texts = [generator.text(generator.randint(1, 200)) for _ in range(40)]
    texts += [
        f"{generator.text(30)} {passage}\n{generator.text(30)}" for _ in range(40)
    ]
    texts += [
        f"{generator.text(8)} {line} {generator.choice(['to be', 'or not', 'to go'])} {generator.word()}"
        for _ in range(80)
    ]
    texts += [
        " ".join(generator.edited(words_of(text), 2)) for text in texts[:20]
    ] + texts[20:30] * 2
    texts += [
        passage.replace(" ", " \t\n"),
        long_text,
        long_text[190_000:200_000],
        f"{generator.text(80)} " * 2,
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "w" * 399,
        "ab" * 201,
        "tick tock " * 300,
        "tock tick " * 10,
    ]
    generator.shuffle(texts)
    return [*enumerate(texts), (None, passage), (7, texts[7]), *EDGE_CASE_DOCS]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 600])
def test_keep_first_dedup_matches_brute_force(
    make_frame, corpus, shard_bytes, no_broadcasts
):
    result = remove_seen_passages(
        make_frame(corpus, DOCS_SCHEMA).repartition(3), shard_bytes=shard_bytes
    )
    assert found(result, words_of) == expected_keep_first_results(corpus, 13)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2_000])
def test_byte_level_dedup_matches_brute_force(make_frame, corpus, shard_bytes):
    result = remove_repeated_passages(
        make_frame(corpus, DOCS_SCHEMA).repartition(3), shard_bytes=shard_bytes
    )
    assert found(result, bytes) == expected_remove_all_results(corpus, 400, str.encode)


@pytest.mark.parametrize("size", [1, 50])
def test_word_level_dedup_matches_brute_force(make_frame, corpus, size):
    result = remove_repeated_passages(make_frame(corpus, DOCS_SCHEMA), size, "words")
    expected = expected_remove_all_results(
        corpus, size, lambda text: tuple(words_of(text))
    )
    assert found(result, lambda kept_bytes: words_of(kept_bytes.decode())) == expected


def test_dedup_preserves_whitespace_and_other_columns(make_frame):
    docs = make_frame(
        [(1, " a b\nc d "), (2, "x\ty a  b c\n\nz\n"), (3, "b c d")], DOCS_SCHEMA
    )
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("kept", "_key", "_spans", "anchor", "start", "text_hash")
    }
    rows = sorted(
        remove_seen_passages(docs.withColumns(conflicting_columns), 3).collect()
    )
    assert [row.kept for row in rows] == [" a b\nc d ", "x\ty z\n", ""]
    assert {
        row[name] for row in rows for name in conflicting_columns if name != "kept"
    } == {"mine"}


@pytest.mark.parametrize("operator", [remove_seen_passages, remove_repeated_passages])
def test_handles_empty_input(make_frame, operator):
    assert operator(make_frame([], DOCS_SCHEMA)).collect() == []


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
    st.integers(1, 12),
    st.integers(1, 30),
)
def test_segments_cover_each_window_once_and_all_duplicates_are_flagged(
    texts, window_size, windows_per_pass
):
    selector = repeats.AnchorSelector(Bytes, window_size, max(window_size * 2 // 3, 1))
    batch = pa.record_batch(
        {"text": texts, "row_hash": list(range(len(texts))), "salt": [1] * len(texts)}
    )
    with patch.object(repeats, "_WINDOWS_PER_PASS", windows_per_pass):
        segments = pa.record_batch(selector.pieces(batch))
        buckets = pa.record_batch(selector.sightings(3, batch))
    flagged_anchors = {
        pair
        for i in range(len(buckets))
        for pair in zip(*repeats._find_repeated_anchors(buckets[i : i + 1]).values())
    }
    occurrences = [
        (segment["row_hash"], segment["start"] + start, window, segment["anchor"])
        for segment in segments.to_pylist()
        for start, window in enumerate(
            sliding_windows(segment["text"].decode(), window_size)
        )
    ]
    assert [entry[:3] for entry in occurrences] == [
        (row, start, window)
        for row, text in enumerate(texts)
        for start, window in enumerate(sliding_windows(text, window_size))
    ]
    counts = Counter(window for _, _, window, _ in occurrences)
    assert len({entry[2:] for entry in occurrences}) == len(counts)
    assert {
        (np.int64(anchor).astype(np.int32), row)
        for row, _, window, anchor in occurrences
        if counts[window] > 1
    } <= flagged_anchors


token_sequences = st.lists(
    st.lists(st.integers(0, 3), max_size=12), min_size=1, max_size=6
)


@given(
    token_sequences,
    st.lists(st.integers(0, 9), min_size=1, max_size=12),
    st.integers(0, 6),
)
def test_matching_statistics_match_brute_force(sequences, query, cutoff):
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    index = FmIndex(
        symbols,
        sizes_to_offsets([len(sequence) for sequence in sequences]),
        np.arange(len(sequences)),
    )
    ends = np.arange(1, len(query) + 1)
    lengths = index.matching_statistics(
        np.array(query), np.zeros_like(ends), ends, np.full_like(ends, cutoff)
    )
    preceding_bytes = b"\xff".join(map(bytes, sequences[:cutoff]))
    assert lengths.tolist() == [
        max(
            size
            for size in range(end + 1)
            if bytes(query[end - size : end]) in preceding_bytes
        )
        for end in ends
    ]


@given(st.lists(st.sampled_from([0, 0, 0, 255]), max_size=80), st.integers(1, 20))
def test_radix_sort_returns_exactly_the_tied_suffixes_in_order(symbols, depth):
    all_windows = sliding_windows(bytes(symbols), depth)
    tied_starts = find_tied_suffixes(
        np.array(symbols, np.uint8), np.arange(len(all_windows)), depth
    )
    assert len(set(tied_starts)) == len(tied_starts)
    assert [all_windows[start] for start in tied_starts] == sorted(
        w for w in all_windows if all_windows.count(w) > 1
    )
