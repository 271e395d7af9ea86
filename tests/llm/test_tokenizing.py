import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from hoopline.llm import segments
from hoopline.llm.token_counts import count_tokens
from hoopline.llm.tokenizing import BatchTokenizer, load_tokenizer
from tests.llm.samples import by_id, generate_mixed_texts, make_dirty_documents_df

TEXT_FRAGMENTS = [
    *"aZé7.,'-!漢 \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u205f\u3000\u0301",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=8
)


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def tokenizer(request):
    return request.getfixturevalue(request.param)


def encode_to_id_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS)
def test_segmenting_text_preserves_token_ids_and_counts(tokenizer, library_ids, texts):
    batch_tokenizer = load_tokenizer(tokenizer)
    expected = [library_ids(tokenizer, text) for text in texts]
    assert batch_tokenizer.cuts_words
    assert encode_to_id_lists(batch_tokenizer, texts) == expected
    pre_tokens, offsets = batch_tokenizer.pre_tokenize(pa.array(texts, pa.string()))
    token_counts = np.split(batch_tokenizer.count_pieces(pre_tokens), offsets[1:])[:-1]
    assert list(map(sum, token_counts)) == list(map(len, expected))


def test_text_is_not_segmented_when_tokenizer_merges_across_whitespace():
    bpe_tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    assert encode_to_id_lists(BatchTokenizer(bpe_tokenizer), ["a a", ""]) == [
        [2, 0],
        [],
    ]


def test_cache_reset_at_capacity_preserves_token_ids(
    tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(segments, "CAPACITY_BYTES", 9000)
    monkeypatch.setattr(segments, "_SLOT_BITS", 6)
    batch_tokenizer = BatchTokenizer(Tokenizer.from_file(tokenizer))
    for text in filter(None, generate_mixed_texts().values()):
        assert encode_to_id_lists(batch_tokenizer, [text]) == [
            library_ids(tokenizer, text)
        ]


@pytest.mark.parametrize("broadcast", [0, 300])
def test_token_counts_match_tokenizers_library(
    spark, tokenizer, library_ids, broadcast
):
    texts = generate_mixed_texts()
    counts = by_id(
        count_tokens(
            make_dirty_documents_df(spark, texts.items()), tokenizer, broadcast
        )
    )
    assert {doc_id: row[1:] for doc_id, row in counts.items()} == {
        doc_id: (len((text or "").encode()), len(library_ids(tokenizer, text)))
        for doc_id, text in texts.items()
    }


def test_count_tokens_returns_no_rows_for_empty_input(no_documents, byte_tokenizer):
    assert count_tokens(no_documents, byte_tokenizer).collect() == []
