import random

import pytest
from pyarrow import orc
from pyspark.sql import functions as F

from hoopline.llm.token_store import (
    StorageLayout,
    read_tokens,
    with_start_offsets,
    write_tokens,
)
from tests.llm.samples import (
    by_id,
    make_documents_df,
    generate_mixed_texts,
    generate_random_text,
    make_dirty_documents_df,
)


def test_writes_token_ids_in_document_order(
    spark, tmp_path, byte_tokenizer, library_ids
):
    texts = generate_mixed_texts()
    store_dir = tmp_path / "tokens"
    write_tokens(
        make_dirty_documents_df(spark, texts.items()),
        str(store_dir),
        byte_tokenizer,
        end_id=0,
    )

    expected = {
        doc_id: library_ids(byte_tokenizer, texts[doc_id]) + [0]
        for doc_id in sorted(texts)
    }
    files = sorted(store_dir.glob("*.orc"))
    stored_rows = [row for file in files for row in orc.read_table(file).to_pylist()]
    assert [(row["doc_id"], row["ids"]) for row in stored_rows] == list(
        expected.items()
    )

    offsets = by_id(with_start_offsets(read_tokens(spark, str(store_dir)).drop("ids")))
    start = 0
    for doc_id, ids in expected.items():
        assert (offsets[doc_id].start, offsets[doc_id].n_tokens) == (start, len(ids))
        start += len(ids)


def test_empty_input_writes_empty_store(spark, tmp_path, no_documents, byte_tokenizer):
    write_tokens(no_documents, str(tmp_path / "tokens"), byte_tokenizer, end_id=0)
    assert (
        with_start_offsets(
            read_tokens(spark, str(tmp_path / "tokens")).drop("ids")
        ).collect()
        == []
    )


@pytest.fixture(scope="module")
def even_ids(spark, tmp_path_factory, byte_tokenizer):
    """Write 8,000 documents with even IDs to many small ORC stripes and return the store path."""
    rng = random.Random(0)
    store_dir = tmp_path_factory.mktemp("store") / "tokens"
    documents_df = make_documents_df(
        spark, [(2 * n, generate_random_text(rng, 100)) for n in range(8000)]
    )
    layout = StorageLayout(
        stripe_bytes=1 << 16, rows_per_group=1000, bloom_false_positives=1e-6
    )
    write_tokens(documents_df, str(store_dir), byte_tokenizer, 0, layout)
    return store_dir


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_statistics_and_bloom_filters_prune_lookups(spark, even_ids):
    tokens_df = read_tokens(spark, str(even_ids))
    assert 0 < count_scanned_rows(tokens_df.filter("doc_id = 5000")) < 500
    assert count_scanned_rows(tokens_df.filter("doc_id = 5001")) == 0


def test_single_file_is_split_into_partitions_by_stripe(spark, even_ids):
    file = sorted(even_ids.glob("*.orc"))[0]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    partition_counts = (
        read_tokens(session, str(file))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert 1 < len(partition_counts) <= orc.ORCFile(file).nstripes
    assert (
        sum(row_count for _, row_count in partition_counts) == orc.ORCFile(file).nrows
    )
