import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourmart.llm import queries
from hourmart.llm.packing import PackingConfig, assemble_sequences, pack_documents
from hourmart.llm.tokens import TextEncoder
from hourmart.llm.windows import Piece, pack_pool
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)

CHARACTERS = "aZ9 ~.'<|!\t\n\x00\x1c\x85\xa0éΣ\u0130\u0301\u0338😀中"
FRAGMENTS = [*CHARACTERS, "'s", "<|endoftext|>", "word"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_config().tokenizer_file)


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def group_rows(rows, key: str, order_by: str) -> dict[int, list]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        groups[row[key]].append(row)
    return groups


def is_contiguous(pieces, position_col: str) -> bool:
    starts = np.cumsum([0, *(piece.length for piece in pieces[:-1])])
    return [piece[position_col] for piece in pieces] == starts.tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = TextEncoder(path)
    reference = Tokenizer.from_file(path)

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
        )
    )
    @settings(deadline=None, database=None, max_examples=300)
    def assert_token_ids_match(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder(pa.array(texts, pa.string()))
        ] == expected

    assert_token_ids_match()


def test_sample_packing_is_lossless_with_low_padding(spark, sample_source, tokenizer):
    pieces_df = queries.packed_pieces(spark, sample_source)
    rows = pieces_df.collect()
    pieces_by_doc = group_rows(rows, "doc_id", "start")
    for doc_id, text in read_sample_rows(sample_source, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = pieces_by_doc.pop(doc_id)
        assert is_contiguous(pieces, "start") and sum(
            piece.length for piece in pieces
        ) == len(ids)
        for piece in pieces:
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
            assert piece.doc_tokens == len(ids)
    assert not pieces_by_doc

    sequences = group_rows(rows, "sequence_id", "offset").values()
    assert all(is_contiguous(pieces, "offset") for pieces in sequences)
    padding = [
        pieces[0].context_size - sum(piece.length for piece in pieces)
        for pieces in sequences
    ]
    assert min(padding) >= 0 and sum(padding) < 0.005 * sum(row.length for row in rows)
    assert {512, 2048} <= {row.context_size for row in rows}
    assert "Exchange" not in get_physical_plan(pieces_df)


def test_gaps_are_filled_from_shorter_tiers_before_splitting_pieces():
    windows, unpacked = pack_pool(make_pieces([13, 9, 7, 3, 3, 1, 20, 2]), (4, 16), 0)
    assert sorted(
        (window.size, sorted(map(len, window.pieces))) for window in windows
    ) == [
        (4, [1, 3]),
        (4, [4]),
        (16, [3, 13]),
        (16, [7, 9]),
        (16, [16]),
    ]
    assert list(map(len, unpacked)) == [2]


@given(st.lists(st.integers(1, 150), max_size=40), st.integers(0, 3))
@settings(deadline=None, database=None)
def test_pack_pool_preserves_tokens_and_limits_padding(lengths, max_padding):
    windows, unpacked = pack_pool(make_pieces(lengths), (4, 16, 64), max_padding)
    pieces = unpacked + [piece for window in windows for piece in window.pieces]
    tokens = sorted(
        (piece.doc_id, pos) for piece in pieces for pos in piece.ids.tolist()
    )
    assert tokens == [
        (doc_id, pos) for doc_id, length in enumerate(lengths) for pos in range(length)
    ]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert all(
        0 <= window.gap <= max_padding * (window.size == 64) for window in windows
    )
    assert sum(map(len, unpacked)) < 4


def test_edge_case_rows_in_small_pools_produce_balanced_steps(spark, tokenizer):
    texts = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 9 * doc_id % 23))
        for doc_id in range(1500)
    ]
    texts += [
        (-1, None),
        (-2, ""),
        (-3, generate_text(0, 5000)),
        (None, "no id"),
        *[(-4, "twice")] * 2,
    ]
    docs_df = spark.createDataFrame(
        [(*row, 0) for row in texts], f"{DOCUMENT_SCHEMA}, offset int"
    )
    config = PackingConfig(tiers=(16, 64), ranks=2, max_padding=0, pool_tokens=4000)
    pieces_df = pack_documents(
        docs_df.coalesce(2), queries.get_tokenizer_config(), config
    )
    sequences = assemble_sequences(pieces_df).collect()

    packed_ids = np.frombuffer(b"".join(row.token_ids for row in sequences), "<u4")
    expected_ids = [[*tokenizer.encode(text or "").ids, 1] for _, text in texts]
    assert Counter(packed_ids.tolist()) == Counter(
        token for ids in expected_ids for token in ids
    )
    tokens_per_step = Counter()
    attention_costs = defaultdict(lambda: [0, 0])
    for row in sequences:
        tokens_per_step[row.step_id] += sum(row.piece_lengths)
        attention_costs[row.step_id][row.rank] += sum(
            length**2 for length in row.piece_lengths
        )
    assert sum(count != 2 * 64 for count in tokens_per_step.values()) <= 4
    assert sum(map(min, attention_costs.values())) > 0.9 * sum(
        map(max, attention_costs.values())
    )
