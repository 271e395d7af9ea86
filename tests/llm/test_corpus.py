import pytest

from hoopline.llm import corpus
from hoopline.llm.corpus import ROW_BYTES, Corpus
from tests.compare import metric
from tests.llm.samples import make_documents_df

UNIQUE_ROWS = [(doc_id, f"text {doc_id}", "en") for doc_id in range(10, 200)]
CONFLICTING_ROWS = [
    (1, "a", "en"),
    (1, "b", None),
    (1, None, "fr"),
    (2, "c", "de"),
    (2, "c", "en"),
]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    make_documents_df(
        spark, [*UNIQUE_ROWS, *CONFLICTING_ROWS, (None, "no id")]
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("broadcast_ids, shuffles_text", [(3, False), (2, True)])
def test_deduplication_avoids_text_shuffle_for_few_duplicate_ids(
    documents, monkeypatch, broadcast_ids, shuffles_text
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", broadcast_ids)
    deduplicated_df = Corpus.of(documents, "lang").rows
    assert sorted(deduplicated_df.collect()) == [
        (1, "b", None),
        (2, "c", "en"),
        *UNIQUE_ROWS,
    ]
    assert (
        bool(metric(deduplicated_df, "Exchange", "shuffleRecordsWritten", "text"))
        == shuffles_text
    )


def test_reads_text_only_when_byte_size_is_requested(documents):
    unique_df = documents.filter("doc_id >= 10")
    unreadable_df = unique_df.selectExpr("doc_id", "raise_error(text) AS text")
    assert Corpus.of(unreadable_df).n_documents == len(UNIQUE_ROWS)
    assert Corpus.of(unique_df).n_bytes == sum(
        len(text) + ROW_BYTES for _, text, _ in UNIQUE_ROWS
    )
