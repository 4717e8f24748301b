"""Encode and decode text with a SentencePiece model.

Each batch of texts is split into pre-tokens at boundaries that no piece can span, and the distinct pre-tokens are
concatenated. Binary search on a suffix array of the result finds every occurrence of every piece. These occurrences
form the edges of a lattice, which are sorted by position and relaxed for all pre-tokens at once: by merge order for
a BPE model, and by total score for a unigram model.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from orderloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from orderloom.llm.columns import (
    BroadcastValue,
    iter_chunks,
    make_text_udf,
    with_struct_fields,
)
from orderloom.llm.lattice import Segmenter
from orderloom.llm.reserved_pieces import ReservedPieces
from orderloom.runtime import repartition_if_small

# Larger batches deduplicate more pre-tokens. The lattice uses far more memory per character, so its limit is lower.
BATCH_BYTES = 2**21
LATTICE_BYTES = 2**17

_SPACE_MARK = "▁"
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def encode_texts(docs: DataFrame, model: "PieceModel") -> DataFrame:
    """Tokenize each full text, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding is lossless).

    Null or empty texts produce no tokens. No control tokens are added, and control token names in the input are
    treated as plain text. A text does not round-trip if it contains the SentencePiece whitespace marker, is changed
    by normalization, or has a character the model cannot represent. Rows are encoded independently, so null ids and
    duplicate rows do not affect the result, and empty input produces empty output.
    """
    broadcast_model = BroadcastValue(docs.sparkSession, model)

    def encode_batch(texts: list[bytes]) -> pa.Array:
        ids, counts = broadcast_model.value.encode(texts)
        round_trip = [
            decoded == text
            for decoded, text in zip(broadcast_model.value.decode(ids, counts), texts)
        ]
        return to_struct_array(
            token_ids=to_list_array(ids, counts),
            n_tokens=counts,
            round_trip=pa.array(round_trip, pa.bool_()),
        )

    encode_udf = make_text_udf(
        encode_batch,
        "struct<token_ids: array<int>, n_tokens: bigint, round_trip: boolean>",
        BATCH_BYTES,
    )
    return with_struct_fields(repartition_if_small(docs), encode_udf("text"))


def decode_tokens(df: DataFrame, model: "PieceModel") -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    Null or empty lists decode to an empty string, and control tokens produce no output. Null or out-of-vocabulary
    ids decode as the unknown token. Each byte token that is not part of a valid UTF-8 character becomes U+FFFD.
    """
    broadcast_model = BroadcastValue(df.sparkSession, model)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for chunk in iter_chunks(counts, BATCH_BYTES // 4):
                texts = broadcast_model.value.decode(
                    id_lists[chunk].flatten().fill_null(-1).to_numpy(), counts[chunk]
                )
                yield pa.array(texts, pa.binary()).view(pa.string())

    return df.withColumn(
        "text",
        F.arrow_udf(decode_batches, "string")(F.col("token_ids").cast("array<bigint>")),
    )


def load_piece_model(path: str | Path) -> "PieceModel":
    """Load a BPE or unigram ``.model`` file. Only the driver needs the file; executors get the model by broadcast.

    A BPE model may have user-defined pieces. Each occurrence of one in a text is encoded as that piece's id.
    """
    serialized = Path(path).read_bytes()
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    is_bpe = trainer_spec.model_type == TrainerSpec.BPE
    vocab = {}
    byte_ids = {}
    reserved = {}
    surfaces = []
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            vocab[entry.piece.replace(_SPACE_MARK, " ")] = piece_id
            surfaces.append(entry.piece.replace(_SPACE_MARK, " ").encode())
        elif entry.type == piece_types.BYTE:
            byte_ids[int(entry.piece[1:-1], 16)] = piece_id
            surfaces.append(bytes.fromhex(entry.piece[3:-1]))
        elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surfaces.append(
                trainer_spec.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
        elif entry.type == piece_types.USER_DEFINED and is_bpe:
            surfaces.append(entry.piece.replace(_SPACE_MARK, " ").encode())
            # SentencePiece escapes spaces before matching, so a piece containing a literal space never matches.
            if " " not in entry.piece:
                reserved[surfaces[-1]] = piece_id
        else:
            raise ValueError(
                f"{path} has the piece {entry.piece!r}, which is unused, or user-defined outside BPE"
            )
    if (
        trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            f"{path} is not a BPE or unigram model that marks the beginnings of words"
        )

    scores = [entry.score for entry in proto.pieces]
    needs_normalizer = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        Segmenter(vocab, scores, trainer_spec.unk_id, is_bpe),
        ReservedPieces(reserved) if reserved else None,
        surfaces,
        (
            [byte_ids[value] for value in range(256)]
            if trainer_spec.byte_fallback
            else None
        ),
        b" " if normalizer_spec.add_dummy_prefix else b"",
        normalizer_spec.remove_extra_whitespaces,
        SentencePieceProcessor(model_proto=serialized) if needs_normalizer else None,
    )


class PieceModel:
    """An array-backed SentencePiece tokenizer. A batch is a flat array of token ids plus a token count per text."""

    def __init__(
        self,
        segmenter: Segmenter,
        reserved: ReservedPieces | None,
        surfaces: list[bytes],
        byte_ids: list[int] | None,
        prefix: bytes,
        remove_extra_whitespaces: bool,
        normalizer: SentencePieceProcessor | None,
    ):
        self._segmenter = segmenter
        self._reserved = reserved
        self._prefix = prefix
        self._normalizer = normalizer
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._tidies_spaces = remove_extra_whitespaces
        self._byte_ids = byte_ids and np.array(byte_ids, np.int32)
        self._opens_word = np.zeros(len(surfaces), bool)
        text_piece_ids = (
            np.append(segmenter.ids, reserved.ids) if reserved else segmenter.ids
        )
        self._opens_word[text_piece_ids] = [
            surfaces[piece_id].startswith(b" ") for piece_id in text_piece_ids
        ]

        # It is safe to split between two bytes if the second starts a UTF-8 character and no piece contains the pair.
        can_split = np.tile((np.arange(256) & 0xC0) != 0x80, (256, 1))
        for pair in {
            pair for piece_id in segmenter.ids for pair in pairwise(surfaces[piece_id])
        }:
            can_split[pair] = False
        self._can_cut = can_split.ravel()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pretokens, text_offsets = self._stretches(
            [self._normalized(text) for text in texts]
        )
        dict_array = pretokens.dictionary_encode()
        distinct = dict_array.dictionary
        indices = dict_array.indices.to_numpy()
        chunks = [
            self._encoded(distinct[rows])
            for rows in iter_chunks(
                pc.binary_length(distinct).to_numpy(), LATTICE_BYTES
            )
        ]
        if not chunks:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        encodings = pa.concat_arrays(chunks)
        id_lists = (
            self._reserved.overrule(distinct, encodings)
            if self._reserved
            else encodings
        ).take(indices)
        ids = id_lists.values.to_numpy()
        counts = np.diff(id_lists.offsets.to_numpy()[text_offsets]).astype(np.int64)
        if self._byte_ids is None:
            text_idx = lengths_to_run_ids(counts)
            keep_mask = (ids != self._segmenter.unknown) | run_start_mask(ids, text_idx)
            ids = ids[keep_mask]
            counts = np.bincount(text_idx[keep_mask], minlength=len(texts))
        return ids, counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._segmenter.unknown
        )
        data, byte_offsets = _to_bytes_and_offsets(self._surfaces.take(ids))
        token_offsets = lengths_to_offsets(counts)
        is_word_start = np.append(self._opens_word[ids], False)
        # Strip the leading space from each text's first non-empty piece. If the model removes extra whitespace, a
        # piece that is just a space counts as empty.
        nonempty_idx = np.flatnonzero(
            np.diff(byte_offsets, append=len(data) + 1)
            > (is_word_start & self._tidies_spaces)
        )
        first_idx = nonempty_idx[np.searchsorted(nonempty_idx, token_offsets[:-1])]
        starts = byte_offsets[first_idx] + (
            is_word_start[first_idx] & bool(self._prefix or self._tidies_spaces)
        )
        return [
            _sanitize_utf8(data[start:end])
            for start, end in zip(
                starts.tolist(), byte_offsets[token_offsets[1:]].tolist()
            )
        ]

    def _normalized(self, text: bytes) -> bytes:
        text = _sanitize_utf8(text)
        text = (
            self._normalizer.normalize(text.decode()).encode()
            if self._normalizer
            else text and self._prefix + text
        )
        return text.replace(_SPACE_MARK.encode(), b" ")

    def _stretches(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split the texts at every safe boundary and return the pre-tokens and each text's offset into them."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        if self._reserved:
            self._reserved.isolate(joined, text_offsets, is_boundary)
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ), np.searchsorted(boundaries, text_offsets)

    def _encoded(self, pretokens: pa.Array) -> pa.ListArray:
        text, byte_offsets = _to_bytes_and_offsets(pretokens)
        data = np.frombuffer(text, np.uint8)
        code_points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
        char_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        ids, starts = self._segmenter.segment(
            code_points, np.searchsorted(char_starts, byte_offsets)
        )
        starts = char_starts[starts]
        if self._byte_ids is not None:
            repeats = np.where(
                ids == self._segmenter.unknown, np.diff(starts, append=len(data)), 1
            )
            ids = np.repeat(ids, repeats)
            starts = concat_ranges(starts, repeats)
            ids = np.where(
                ids == self._segmenter.unknown, self._byte_ids[data[starts]], ids
            )
        return to_list_array(
            ids.astype(np.int32), np.diff(np.searchsorted(starts, byte_offsets))
        )


def _to_bytes_and_offsets(values: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated values and their byte offsets."""
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(values)], values),
        pa.scalar(b"", values.type),
    )
    return joined[0].as_py(), lengths_to_offsets(pc.binary_length(values).to_numpy())


def _sanitize_utf8(text: bytes) -> bytes:
    try:
        text.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", text.decode(errors="surrogateescape")).encode()
    return text
