"""Compare encoding and decoding with the SentencePiece library. The malformed byte sequences are synthetic."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from orderloom.llm.plans import PIECE_MODEL_FILE
from orderloom.llm.sentence_pieces import decode_tokens, encode_texts, load_piece_model
from orderloom.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import column, make_df

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a   b ",
    " " * 99,
    "a" * 3001,
    "ab" * 700,
    "-" * 131,
    "<s></s><unk><0x41>",
    "\n\t\x00",
    "𝔘𝔘 ꙮ▁x",
]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "a",
    "e",
    "in",
    "the",
    "ing",
    "ss",
    "--",
    "=",
    ".",
    "\n",
    "1",
    "é",
    "я",
    "語",
    "📦",
    "ꙮ",
    "▁",
]


def load_model_and_reference(path):
    return load_piece_model(path), SentencePieceProcessor(model_file=str(path))


def assert_encoding_matches_reference(models, texts):
    model, reference = models
    ids, counts = model.encode([text.encode() for text in texts])
    expected = reference.encode(texts)
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected
    assert [text.decode() for text in model.decode(ids, counts)] == [
        reference.decode(token_ids) for token_ids in expected
    ]


def random_texts(seed, count):
    rng = random.Random(seed)
    return [
        "".join(
            rng.choices(
                rng.sample(TEXT_FRAGMENTS, rng.randint(1, 8)), k=rng.randrange(40)
            )
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def models(model_path):
    return load_model_and_reference(model_path)


@settings(deadline=None, derandomize=True)
@given(
    st.text("ab語", min_size=1, max_size=200),
    st.lists(st.text("abc📦", min_size=1, max_size=4), max_size=9),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    patterns = [*patterns, text[:30], text[-25:], text[-3:] + "a"]
    pattern_codepoints = np.array(patterns, "<U30").view(np.uint32).reshape(-1, 30)
    index = SuffixArray(np.array(list(map(ord, text))), 30)
    assert [text[offset : offset + 30] for offset in index.order] == sorted(
        text[offset : offset + 30] for offset in range(len(text))
    )
    assert sorted(
        zip(*index.occurrences(pattern_codepoints, np.array(list(map(len, patterns)))))
    ) == [
        (i, offset)
        for i, pattern in enumerate(patterns)
        for offset in range(len(text))
        if text.startswith(pattern, offset)
    ]


def test_token_ids_match_reference_bpe_for_documents_pieces_and_edge_cases(
    models, data_root
):
    texts = pq.read_table(data_root / "sf0.01" / "documents.parquet")[
        "text"
    ].to_pylist()
    rng = random.Random(11)
    pieces = [models[1].id_to_piece(piece_id) for piece_id in range(259, 32_000)]
    concatenated_pieces = [
        "".join(rng.choices(pieces[:size], k=6))
        for size in (50, 500, 30_000)
        for _ in range(3000)
    ]
    assert_encoding_matches_reference(
        models,
        [
            *texts,
            *pieces,
            *concatenated_pieces,
            *random_texts(12, 5000),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert_encoding_matches_reference(models, [""])


@pytest.mark.parametrize("model_type", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
@pytest.mark.parametrize("plain", [False, True])
def test_model_variants_with_tied_scores_match_reference(
    model_path, tmp_path, model_type, plain
):
    proto = ModelProto.FromString(model_path.read_bytes())
    rng = random.Random(13)
    del proto.pieces[3000:28_705]
    for piece in proto.pieces[259:]:
        piece.score = -rng.randint(1, 6)
    proto.trainer_spec.model_type = model_type
    if plain:
        del proto.pieces[3:259]
        proto.trainer_spec.byte_fallback = proto.normalizer_spec.add_dummy_prefix = (
            False
        )
    (tmp_path / "variant.model").write_bytes(proto.SerializeToString())
    assert_encoding_matches_reference(
        load_model_and_reference(tmp_path / "variant.model"),
        [*random_texts(14, 3000), *EDGE_CASE_TEXTS],
    )


@pytest.mark.parametrize("tidy", [False, True])
def test_user_defined_pieces_are_not_split_when_overlapping_or_inside_words(
    model_path, tmp_path, tidy
):
    proto = ModelProto.FromString(model_path.read_bytes())
    rng = random.Random(16)
    proto.normalizer_spec.remove_extra_whitespaces = tidy
    # These special tokens are synthetic.
    special_tokens = [
        "<turn>",
        "<turn><turn>",
        "n><",
        "▁<end>",
        "\n",
        "\n\n",
        "ꙮ📦",
        "a b",
    ]
    for token in special_tokens:
        proto.pieces.add(piece=token, type=ModelProto.SentencePiece.USER_DEFINED)
    next(piece for piece in proto.pieces if piece.piece == "in").type = (
        ModelProto.SentencePiece.USER_DEFINED
    )
    (tmp_path / "marked.model").write_bytes(proto.SerializeToString())
    texts = [
        "".join(
            rng.choices([*TEXT_FRAGMENTS, *special_tokens, "<tur"], k=rng.randrange(12))
        )
        for _ in range(3000)
    ]
    assert_encoding_matches_reference(
        load_model_and_reference(tmp_path / "marked.model"),
        [*texts, *special_tokens, "<end>", "<tur", "n>", *EDGE_CASE_TEXTS],
    )

    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        load_piece_model(tmp_path / "unigram.model")


def test_removes_extra_whitespace_when_enabled_in_model(model_path, tmp_path):
    proto = ModelProto.FromString(model_path.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "tidy.model").write_bytes(proto.SerializeToString())
    model, reference = load_model_and_reference(tmp_path / "tidy.model")
    (row,) = encode_texts(documents([(1, "  two   words ")]), model).collect()
    assert (row.token_ids, row.round_trip) == (reference.encode("two words"), False)


def test_edge_case_rows_round_trip_through_spark(models):
    model, reference = models
    encoded_df = encode_texts(
        with_colliding_columns(documents(EDGE_CASE_ROWS), "token_ids", "n_tokens"),
        model,
    )
    rows = decode_tokens(
        encoded_df.withColumn("given", encoded_df.text), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        text = row.given or ""
        assert (row.token_ids, row.n_tokens) == (
            reference.encode(text),
            len(row.token_ids),
        )
        assert (row.text, row.round_trip) == (text.replace("▁", " "), "▁" not in text)
    assert_colliding_columns_preserved(encoded_df)
    assert decode_tokens(encode_texts(documents([]), model), model).collect() == []


def test_decoding_arbitrary_token_ids_matches_reference(models):
    (model, reference), rng = models, random.Random(15)
    id_sequences = [
        rng.choices(
            [0, 1, 2, 35, 68, 131, 172, 198, 229, 243, 259, 272, 28705], k=n % 7
        )
        for n in range(700)
    ]
    tokens_df = make_df(
        "place int, token_ids array<bigint>",
        *enumerate([*id_sequences, None, [None, -1, 2**40]]),
    )
    expected = [*map(reference.decode, id_sequences), "", reference.decode([0, 0, 0])]
    assert column(decode_tokens(tokens_df, model).orderBy("place"), "text") == expected
