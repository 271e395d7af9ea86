import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopline.llm import arrays, periodic_runs
from hoopline.llm.corpus import BATCH_BYTES
from hoopline.llm.periodic_runs import collapse_runs, find_runs
from hoopline.llm.queries import loop_report
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_random_text,
    make_dirty_documents_df,
    words_of,
)


def find_reference_runs(words, min_words=6, min_repeats=4):
    """Find periodic runs by brute force, keeping the smallest period for each span."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(min_words, min_repeats * period):
                    period_by_span.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted(
        ((*span, min_period) for span, min_period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def find_runs_per_sequence(sequences, min_words=6, min_repeats=4):
    offsets = arrays.lengths_to_offsets([len(sequence) for sequence in sequences])
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int64
    )
    runs = find_runs(symbols, offsets, min_words, min_repeats).tolist()
    return [
        [
            (start - low, length, period)
            for start, length, period in runs
            if low <= start < high
        ]
        for low, high in zip(offsets, offsets[1:])
    ]


# Nested repeats over a three-symbol alphabet, so short k-grams recur well within a single period.
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 7)), max_size=3).map(
        lambda parts: [
            symbol for pattern, repeats in parts for symbol in pattern * repeats
        ][:600]
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=3),
    st.integers(1, 12),
    st.integers(3, 5),
)
def test_find_runs_matches_reference(sequences, min_words, min_repeats):
    expected = [
        find_reference_runs(sequence, min_words, min_repeats) for sequence in sequences
    ]
    assert find_runs_per_sequence(sequences, min_words, min_repeats) == expected


@pytest.mark.parametrize("period", [2, 5, 6, 18, 19, 57, 58, 174, 175])
def test_requires_four_full_repeats_at_period_band_boundaries(period):
    sequence = ([0] * (period - 1) + [1]) * 4
    full_runs, truncated_runs = find_runs_per_sequence([sequence, sequence[:-1]])
    assert (full_runs, truncated_runs) == (
        find_reference_runs(sequence),
        find_reference_runs(sequence[:-1]),
    )
    assert (0, 4 * period, period) in full_runs and period not in {
        run[2] for run in truncated_runs
    }


def test_long_run_is_extended_once(monkeypatch):
    calls = []
    original_common_length = periodic_runs._common_length
    monkeypatch.setattr(
        periodic_runs,
        "_common_length",
        lambda *args: calls.append(1) or original_common_length(*args),
    )
    assert find_runs_per_sequence([[7] * 50_000 + [1, 2, 3] * 50_000]) == [
        [(0, 50_000, 1), (50_000, 150_000, 3)]
    ]
    assert len(calls) == 2


def test_collapse_runs_matches_reference_on_edge_cases(spark):
    rng = random.Random(0)
    repetitive_texts = [
        f"{generate_random_text(rng, 5)} {(generate_random_text(rng, n, 3) + ' ') * 5}{generate_random_text(rng, 5)}"
        for n in range(30)
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *repetitive_texts, *repetitive_texts[:3]], -9)
    )
    result = by_id(collapse_runs(make_dirty_documents_df(spark, texts.items())))
    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        words = words_of(texts[doc_id])
        runs = find_reference_runs(words)
        removed_indices = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        assert (row.runs, row.n_words, row.n_removed) == (
            runs,
            len(words),
            len(removed_indices),
        )
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def test_collapse_runs_preserves_whitespace_is_case_sensitive_and_handles_oversized_text(
    spark,
):
    pattern = " ".join(map(str, range(BATCH_BYTES // 12)))
    texts = {
        1: " Go\tno no\nno no no no\n\nend ",
        2: "no no no No no no",
        3: f"{pattern} " * 5,
    }
    result = by_id(collapse_runs(make_documents_df(spark, texts.items())))
    assert [result[doc_id].text for doc_id in texts] == [
        " Go\tno\n\nend ",
        texts[2],
        f"{pattern} ",
    ]


def test_reports_first_run_when_lengths_tie(spark):
    report = by_id(
        loop_report(
            make_documents_df(spark, [(1, "x " + "a b " * 4 + "c " * 8), (2, None)])
        )
    )
    assert report[1][1:6] == (2, 1, 8, 2, 4000) and report[2][1:6] == (
        0,
        None,
        None,
        None,
        None,
    )


def test_empty_input(no_documents):
    assert loop_report(no_documents).collect() == []


def test_preserves_passthrough_columns_unless_names_collide(spark):
    documents_df = make_dirty_documents_df(
        spark, [(1, "go " * 9 + "on", "en"), (2, None, None), (3, "kurz", "de")]
    )
    result_df = collapse_runs(
        documents_df, carry=["lang", "n_words", "text", "start", "lang"]
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "runs",
        "lang",
        "start",
    ]
    assert by_id(result_df.drop("runs")) == {
        1: (1, "go on", 10, 8, "en", "x"),
        2: (2, "", 0, 0, None, "x"),
        3: (3, "kurz", 1, 0, "de", "x"),
    }
