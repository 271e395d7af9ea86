import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hoopline.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    fill_windows,
    pack,
    build_sequences,
)
from tests.llm.samples import (
    make_documents_df,
    generate_mixed_texts,
    make_dirty_documents_df,
)


def get_window_token_counts(windows):
    return sorted(sum(piece.length for piece in pieces) for pieces in windows)


def test_each_placement_minimizes_sum_of_squares():
    rng, packer, level_counts = random.Random(0), SumOfSquaresPacker(12), Counter()
    for doc_id in range(400):
        size = rng.randint(1, 12)

        def simulate_placement(level):
            return level_counts + Counter([level + size]) - Counter([level])

        def compute_sum_of_squares(level):
            return sum(
                count**2
                for fill, count in simulate_placement(level).items()
                if fill < 12
            )

        candidate_levels = sorted(
            (level for level in [0, *level_counts] if level + size <= 12), reverse=True
        )
        level_counts = simulate_placement(
            min(candidate_levels, key=compute_sum_of_squares)
        )
        packer.place(Piece(doc_id, 0, size))
    assert get_window_token_counts(packer.close(tolerated_gap=12)) == sorted(
        level_counts.elements()
    )


def test_splits_least_filled_window_only_when_gaps_exceed_tolerance():
    lengths = [(1, 7), (2, 6), (3, 5)]
    assert get_window_token_counts(fill_windows(lengths, 10, tolerated_gap=10)) == [
        5,
        6,
        7,
    ]
    assert fill_windows(lengths, 10, tolerated_gap=2) == [
        [(1, 0, 7), (3, 0, 3)],
        [(2, 0, 6), (3, 3, 2)],
    ]


@pytest.mark.parametrize("stream_bytes, streams", [(1 << 24, 1), (60_000, 5)])
def test_packs_each_token_exactly_once(
    spark, word_tokenizer, library_ids, stream_bytes, streams
):
    texts = generate_mixed_texts()
    documents_df = make_dirty_documents_df(spark, texts.items())
    pieces = pack(documents_df, word_tokenizer, 2, 300, 4, stream_bytes).collect()

    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(ids_by_doc[piece.doc_id])
            and len(piece.ids) == 4 * piece.length > 0
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {
        doc_id: library_ids(word_tokenizer, text) + [2]
        for doc_id, text in texts.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 300
    assert sum(length < 296 for length in sequence_lengths.values()) <= streams

    repacked_df = pack(
        documents_df.repartition(7), word_tokenizer, 2, 300, 4, stream_bytes
    )
    assert sorted(repacked_df.collect()) == sorted(pieces)


def test_pads_sequences_unless_length_is_power_of_two(
    spark, word_tokenizer, library_ids
):
    pieces_df = pack(
        make_documents_df(spark, [(1, "a a a a"), (2, "b b b")]),
        word_tokenizer,
        2,
        6,
        6,
    )
    rows = build_sequences(pieces_df, pad_id=258, window=6).collect()
    a, b = library_ids(word_tokenizer, "a b")
    assert {row.n_tokens: np.frombuffer(row.ids, "<u4").tolist() for row in rows} == {
        5: [a, a, a, a, 2, 258],
        4: [b, b, b, 2],
    }


def test_empty_input(no_documents, word_tokenizer):
    assert (
        build_sequences(pack(no_documents, word_tokenizer, 2), pad_id=0).collect() == []
    )
