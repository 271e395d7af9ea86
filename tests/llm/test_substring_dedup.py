import random

import pytest

from hoopline.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.samples import (
    by_id,
    make_documents_df,
    generate_mixed_texts,
    generate_random_text,
    make_dirty_documents_df,
    words_of,
)


def brute_force_substring_dedup(texts, window):
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(ngrams)
    return retained_words


@pytest.mark.parametrize("window", [13, 4, 1])
def test_retained_words_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = generate_mixed_texts()
    for doc_id in rng.sample(range(1000, 2000), 300):
        parts = []
        for source in map(words_of, rng.sample(list(texts.values()), 3)):
            start = rng.randrange(len(source) + 1)
            parts += source[start : start + rng.randrange(window + 4)]
            parts.append(generate_random_text(rng, rng.randrange(9)))
        texts[doc_id] = rng.choice([" ", "\n", " \t"]).join(parts)

    result = by_id(
        remove_duplicate_substrings(
            make_dirty_documents_df(spark, texts.items()), window
        )
    )
    expected = brute_force_substring_dedup(texts, window)
    assert {doc_id: words_of(row.text) for doc_id, row in result.items()} == expected
    words = {doc_id: words_of(text) for doc_id, text in texts.items()}
    for doc_id, row in result.items():
        assert (
            row.n_words == len(words[doc_id]) == len(expected[doc_id]) + row.n_removed
        )
        assert row.n_removed or row.text == (texts[doc_id] or "")
        assert (
            len({r.start + i for r in row.repeats for i in range(r.length)})
            == row.n_removed
        )
        for start, length, source, source_start in row.repeats:
            passage = words[doc_id][start : start + length]
            assert (
                source < doc_id
                and words[source][source_start : source_start + length] == passage
            )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d e", "en"),
        (2, "p q r p q r"),
        (3, " x\ta b\nc d e  y\np q r\n", "de"),
    ]
    result = by_id(
        remove_duplicate_substrings(
            make_documents_df(spark, rows), window=3, carry=["lang"]
        )
    )
    assert result[2].text == "p q r p q r"
    assert result[3] == (3, " x\ty\n", 10, 8, [(1, 5, 1, 0), (7, 3, 2, 0)], "de")


def test_output_columns_override_passthrough_columns_with_same_name(spark):
    documents_df = make_documents_df(spark, [(1, "a b c", "en"), (2, "x a b c", "de")])
    documents_df = documents_df.selectExpr(
        "doc_id", "text", "'old' AS N_WORDS", "-1 AS n_removed", "lang"
    )
    result = by_id(
        remove_duplicate_substrings(
            documents_df, window=3, carry=[*documents_df.columns, "lang"]
        )
    )
    assert result[2] == (2, "x ", 4, 3, [(1, 3, 1, 0)], "de")


def test_shared_passage_is_retained_only_in_first_document(spark):
    passage = generate_random_text(random.Random(0), 60)
    rows = [(n, f"{f'before{n} ' * (n % 9)}{passage} after{n}") for n in range(3000)]
    removal_summary_df = (
        remove_duplicate_substrings(make_documents_df(spark, rows))
        .groupBy("n_removed")
        .agg({"doc_id": "min"})
    )
    assert sorted(removal_summary_df.collect()) == [(0, 0), (60, 1)]


def test_empty_input_returns_no_rows(no_documents):
    assert remove_duplicate_substrings(no_documents).collect() == []
