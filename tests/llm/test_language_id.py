import random

import numpy as np
import pyarrow as pa
import pytest

from hoopline.llm.language_id import LanguageModel, SpectrumKernel
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    make_dirty_documents_df,
)

# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {
    "aa": ["tan", "ris", "mol", "e"],
    "bb": ["nat", "sir", "lom", "e"],
    "cc": ["жу", "ди", "ко", "я"],
}


def generate_labelled_rows(seed, count, words=30):
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        language = rng.choice(["aa", "aa", "aa", "bb", "cc"])
        text = " ".join(
            "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words)
        )
        rows.append((doc_id, text, language))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "aa"), (901, "123", "dd"), (902, "tanris", None)]
    return LanguageModel.fit(
        make_dirty_documents_df(spark, generate_labelled_rows(0, 300) + invalid_rows),
        landmarks_per_language=10,
    )


def test_bitmap_dot_product_counts_shared_ngrams():
    texts = ["Banana", "bandana\nband", "", "a", "ЖУди 👩"]
    padded = [f" {text.lower()} ".replace("\n", " ") for text in texts]
    ngram_sets = [
        {t[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t) - n + 1)}
        for t in padded
    ]
    bitmaps = SpectrumKernel(bits=20).presence(pa.array(texts)).astype(int)
    assert (bitmaps @ bitmaps.T).tolist() == [
        [len(a & b) for b in ngram_sets] for a in ngram_sets
    ]


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = generate_labelled_rows(0, 40, words=4)
    kernel = SpectrumKernel()
    texts = pa.array(
        [text for _, text, _ in rows + generate_labelled_rows(1, 10, words=4)]
    )
    features = kernel.presence(texts).astype(float)
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    gram = features @ features[:40].T
    targets = np.array(
        [[language == name for name in SYLLABLES] for *_, language in rows], float
    )
    expected = gram @ np.linalg.solve(gram[:40] + 0.1 * np.eye(40), targets)
    fitted = LanguageModel.fit(make_documents_df(spark, rows), kernel, ridge=0.1)
    assert fitted.values(texts) == pytest.approx(expected, abs=1e-3)


def test_matches_nystrom_ridge_regression_with_few_landmarks(spark):
    rows = generate_labelled_rows(0, 90, words=4)
    kernel = SpectrumKernel()
    sorted_by_hash = (
        make_documents_df(spark, rows)
        .selectExpr("*", "xxhash64(text) AS draw")
        .orderBy("draw")
        .collect()
    )
    ids_per_language = (
        [row.doc_id for row in sorted_by_hash if row.lang == name] for name in SYLLABLES
    )
    landmark_ids = [doc_id for doc_ids in ids_per_language for doc_id in doc_ids[:5]]
    texts = pa.array([text for _, text, _ in rows])
    presence = kernel.presence(texts).astype(float)
    presence /= np.linalg.norm(presence, axis=1, keepdims=True)
    landmark_similarities = presence @ presence[landmark_ids].T
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_similarities[landmark_ids])
    features = landmark_similarities @ eigenvectors / np.sqrt(eigenvalues)
    targets = np.array(
        [[language == name for name in SYLLABLES] for *_, language in rows], float
    )
    weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(15), features.T @ targets
    )
    for fit_kwargs in ({"landmarks_per_language": 5}, {"max_landmarks": 16}):
        fitted = LanguageModel.fit(make_documents_df(spark, rows), **fit_kwargs)
        assert fitted.values(texts) == pytest.approx(features @ weights, abs=1e-3)


def test_retains_real_languages_despite_many_noisy_labels(spark):
    noisy_rows = [
        (doc_id, f"stray {doc_id}", f"label {doc_id}") for doc_id in range(3000)
    ]
    fitted = LanguageModel.fit(
        make_documents_df(spark, generate_labelled_rows(0, 100) + noisy_rows),
        max_texts=5000,
    )
    assert len(fitted.languages) == 5 and fitted.languages[:3] == tuple(SYLLABLES)


def test_breaks_language_ties_alphabetically(spark):
    documents_df = make_documents_df(
        spark, [(1, "the same text", "zz"), (2, "the same text", "mm")]
    )
    assert {
        row[-2:]
        for row in LanguageModel.fit(documents_df).predict(documents_df).collect()
    } == {("mm", 0.5)}


def test_sampling_retains_rare_language_despite_many_duplicates(spark):
    rows = [
        *generate_labelled_rows(0, 600),
        *((doc_id, "tanris mole", "aa") for doc_id in range(3000)),
        (0, "x", "zz"),
    ]
    fitted = LanguageModel.fit(make_documents_df(spark, rows), texts_per_language=5)
    assert fitted.languages == ("aa", "bb", "cc", "zz")


def test_predicts_language_of_unseen_texts(spark, model):
    rows = generate_labelled_rows(1, 200, words=5)
    predictions = model.predict(make_documents_df(spark, rows)).collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_predict_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "1 " * 400_000 + "жуди коя дикожу"]
    predictions = model.predict(
        make_dirty_documents_df(spark, enumerate(texts))
    ).collect()
    assert len(predictions) == make_dirty_documents_df(spark, enumerate(texts)).count()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter
        assert len(row.text or "") < 800_000 or row.lang_pred == "cc"


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = pa.array([text for _, text, _ in generate_labelled_rows(2, 70)])
    assert np.array_equal(model.values(texts)[5:6], model.values(texts[5:6]))


def test_fit_with_zero_or_one_label(spark, no_documents):
    documents_df = make_documents_df(spark, [(1, "some text")])
    empty_model = LanguageModel.fit(no_documents)
    assert empty_model.predict(no_documents).collect() == []
    assert by_id(empty_model.predict(documents_df))[1][-2:] == ("und", 0.0)
    single_label_model = LanguageModel.fit(
        make_documents_df(spark, [(1, "text", "en")])
    )
    assert by_id(single_label_model.predict(documents_df))[1][-2:] == ("en", 1.0)
