import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import normalizers

from hoopline.llm.sentencepiece_codec import Codec, decode, encode
from hoopline.llm.sentencepiece_model import PieceType, PieceModel
from hoopline.llm.tokenizing import tokenizer_path
from tests.llm.samples import (
    by_id,
    make_documents_df,
    generate_mixed_texts,
    make_dirty_documents_df,
)

TEXT_FRAGMENTS = [
    *"abcte .\n\t\ré漢👩\x00\xa0",
    "  ",
    "the",
    "aaa",
    "<s>",
    "</s>",
    "<unk>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=6
)


def encode_protobuf_field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_unigram_model(
    byte_fallback=True,
    squeeze_blanks=False,
    dummy_prefix=True,
    kind=PieceType.NORMAL,
    rules=b"",
):
    """Build a serialized SentencePiece unigram model with synthetic pieces and scores."""
    rng = random.Random(0)
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    texts = "▁ a b c t h e . ab bc abc ▁a ▁ab th he ▁the ▁t et".split()
    pieces += [(text, -rng.uniform(2, 9), kind) for text in texts]
    fields = [
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, t.encode())
            + encode_protobuf_field(2, s)
            + encode_protobuf_field(3, k),
        )
        for t, s, k in pieces
    ]
    fields.append(
        encode_protobuf_field(
            2, encode_protobuf_field(3, 1) + encode_protobuf_field(35, byte_fallback)
        )
    )
    fields.append(
        encode_protobuf_field(
            3,
            rules
            + encode_protobuf_field(3, dummy_prefix)
            + encode_protobuf_field(4, squeeze_blanks),
        )
    )
    return b"".join(fields)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(
    scope="module",
    params=[
        None,
        {},
        {"byte_fallback": False},
        {"squeeze_blanks": True},
        {"dummy_prefix": False},
    ],
    ids=str,
)
def both(request, model_file):
    is_synthetic = request.param is not None
    model_proto = (
        make_unigram_model(**request.param)
        if is_synthetic
        else Path(model_file).read_bytes()
    )
    return Codec(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(deadline=None, database=None, max_examples=200)
@given(texts=TEXTS)
def test_codec_encode_and_decode_match_sentencepiece(both, texts):
    codec, reference = both
    ids, offsets, parity = codec.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text) for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert parity.all()
    assert codec.decode(ids, offsets).to_pylist() == [
        reference.decode(row) for row in expected
    ]


def test_converted_tokenizer_matches_sentencepiece_on_repeated_spaces(model_file):
    tokenizer = PieceModel.parse(Path(model_file).read_bytes()).to_tokenizer()
    reference = SentencePieceProcessor(model_file=model_file)
    for text in (
        f"{prefix}{' ' * n}the 漢👩" for n in range(70) for prefix in ("", "a")
    ):
        assert tokenizer.encode(text).ids == reference.encode(text)
        assert tokenizer.decode(reference.encode(text)) == text


def test_applies_normalizer_character_map():
    normalizer_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    model_proto = make_unigram_model(squeeze_blanks=True, rules=normalizer_spec)
    codec = Codec(model_proto)
    text = "\uff41\uff42\u3000 the\tcat "
    ids, offsets, parity = codec.encode(pa.array([text]))
    assert parity.all() and ids.tolist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(text)
    assert codec.decode(ids, offsets).to_pylist() == ["ab the cat"]


def test_parity_mismatch_is_flagged_and_corrected(model_file):
    codec = Codec(Path(model_file).read_bytes())
    incorrect_normalizers = [normalizers.Prepend("▁"), normalizers.Lowercase()]
    codec._backend.normalizer = normalizers.Sequence(incorrect_normalizers)
    ids, _, parity = codec.encode(pa.array(["lower case", "with Capital"]))
    assert parity.tolist() == [True, False]
    assert (
        SentencePieceProcessor(model_file=model_file)
        .decode(ids.tolist())
        .endswith("Capital")
    )


def test_incorrect_split_is_flagged_even_when_all_segments_match():
    model_proto = make_unigram_model(dummy_prefix=False)
    codec = Codec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec._splits = True
    ids, offsets, parity = codec.encode(pa.array(["the", "the cat"]))
    assert parity.tolist() == [True, False]
    assert ids[offsets[1] :].tolist() == reference.encode("the cat")


def test_encode_decode_round_trip_on_spark(spark, model_file):
    texts = generate_mixed_texts()
    reference = SentencePieceProcessor(model_file=model_file)
    encoded_df = encode(make_dirty_documents_df(spark, texts.items()), model_file)
    assert {doc_id: row[1:] for doc_id, row in by_id(encoded_df).items()} == {
        doc_id: (len(ids), ids, True, True)
        for doc_id, ids in (
            (doc_id, reference.encode(text or "")) for doc_id, text in texts.items()
        )
    }
    assert dict(decode(encoded_df, model_file).collect()) == {
        doc_id: text or "" for doc_id, text in texts.items()
    }
    assert encode(make_documents_df(spark, [(1, "a▁ b")]), model_file).first()[-2:] == (
        True,
        False,
    )


def test_decode_handles_null_and_invalid_ids(spark, model_file):
    (token_id,) = SentencePieceProcessor(model_file=model_file).encode("the")
    rows = [
        (1, None),
        (2, [1, token_id, None, -5, 99_999, token_id, 2]),
        (None, [3 + 0xE2, 3 + 0x41]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model_file
    )
    assert dict(decoded_df.collect()) == {1: "", 2: "the the", None: "\ufffdA"}


def test_empty_input(no_documents, model_file):
    assert decode(encode(no_documents, model_file), model_file).collect() == []


@pytest.mark.parametrize(
    "content",
    [make_unigram_model()[:-1], make_unigram_model(kind=PieceType.USER_DEFINED)],
)
def test_rejects_truncated_and_unsupported_models(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)
