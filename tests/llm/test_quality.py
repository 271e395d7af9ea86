import random
from collections import Counter

from hoopline.llm.quality import QualityRules, assess_quality, clean_documents
from tests.llm.samples import (
    by_id,
    make_documents_df,
    generate_mixed_texts,
    generate_random_text,
    make_dirty_documents_df,
    words_of,
)

RULES = QualityRules(rare_line=2, min_words=4)


def compute_reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = generate_mixed_texts() | {
        1000 + n: generate_random_text(rng, 45 + n, vocabulary=7) for n in range(40)
    }
    results = by_id(assess_quality(make_dirty_documents_df(spark, texts.items())))
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == {
        doc_id: compute_reference_metrics(text) for doc_id, text in texts.items()
    }
    assert all(row.kept != row.base_failed for row in results.values())


def test_removes_per_host_boilerplate_and_drops_mostly_boilerplate_documents(spark):
    rows = [
        (1, "Page 1 of 9\nred green blue pink\n\nend", "en", "a"),
        (2, "one two three four\n  PAGE 22  of 30\r", None, "a"),
        (3, "page 3 of 9\nonly three words", "en", "a"),
        (4, "page 4 of 9\nanother host has it once", "en", "b"),
        *((doc_id, "exact copies count as one", "en", "a") for doc_id in (5, 6, 7)),
        *(
            (doc_id, f"no host\nfour {'x' * doc_id} words here", "en", None)
            for doc_id in (8, 9, 10)
        ),
    ]
    results = by_id(assess_quality(make_dirty_documents_df(spark, rows), RULES))
    assert [results[doc_id][-4:] for doc_id in (1, 2, 3, 4, 5, 8)] == [
        (True, False, 4, [0]),
        (True, False, 4, [1]),
        (False, True, 4, [0]),
        (True, False, 0, []),
        (True, False, 0, []),
        (True, False, 2, [0]),
    ]
    cleaned = by_id(
        clean_documents(make_dirty_documents_df(spark, rows), RULES, carry=["lang"])
    )
    assert cleaned.keys() == results.keys() - {3}
    assert cleaned[1] == (1, "red green blue pink\n\nend", "en")
    assert cleaned[2] == (2, "one two three four", None)
    assert cleaned[4].text == rows[3][1]


def test_all_columns_can_be_passed_through(spark):
    documents_df = make_documents_df(spark, [(1, "one two three four", "en", "a")])
    cleaned_df = clean_documents(documents_df, RULES, carry=documents_df.columns)
    assert (cleaned_df.columns, cleaned_df.collect()) == (
        documents_df.columns,
        documents_df.collect(),
    )


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    rng = random.Random(0)
    shared_lines = ["in ten"] * 10 + ["in eleven"] * 11 + [""] * 79
    documents_df = make_documents_df(
        spark,
        enumerate(f"{line}\n{generate_random_text(rng, 9)}" for line in shared_lines),
    )

    def get_doc_ids_with_boilerplate(rules):
        return sorted(
            by_id(assess_quality(documents_df, rules).filter("n_removed_words > 0"))
        )

    assert get_doc_ids_with_boilerplate(QualityRules(line_share=0.1)) == list(
        range(10, 21)
    )
    assert get_doc_ids_with_boilerplate(
        QualityRules(line_share=0.5, common_line=9)
    ) == list(range(21))


def test_empty_input(no_documents):
    assert (
        assess_quality(no_documents).collect()
        == clean_documents(no_documents).collect()
        == []
    )
