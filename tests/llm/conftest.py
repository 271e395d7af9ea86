import pytest
from tokenizers import Tokenizer

from hoopline.llm.tokenizing import tokenizer_path
from tests.llm.samples import make_documents_df


@pytest.fixture(scope="session")
def byte_tokenizer():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def library_ids(byte_tokenizer, word_tokenizer):
    """Return a function that encodes a full text to reference token ids using `tokenizers`."""
    tokenizers_by_path = {
        path: Tokenizer.from_file(path) for path in (byte_tokenizer, word_tokenizer)
    }
    return (
        lambda path, text: tokenizers_by_path[path]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])
