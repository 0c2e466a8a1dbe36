"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file.

SentencePiece merges characters in descending score order, breaking ties leftmost first. Mapping
each byte to a unique character and scoring each piece by its negative rank makes this equivalent to
byte-level BPE. The model is serialized directly from the vocabulary, with no training step. Neither
encoding nor decoding requires a shuffle.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from chatloom.llm.arrays import flatten_bytes, lengths_to_offsets
from chatloom.llm.documents import valid_text

# Pre-tokenization pattern used to build the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Matches characters that are not yet in Arrow's Unicode tables.
_NEW_UNICODE_CHARACTER = r"[^\pL\pM\pN\pP\pS\pZ\pC]"

# U+0100 to U+01FF are all ordinary letters with no special handling in SentencePiece.
_FIRST_CHARACTER = 0x100
_BYTE_TO_CHARACTER = {byte: _FIRST_CHARACTER + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# Field numbers and enum values of SentencePiece's ModelProto.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


def encode(
    docs: DataFrame, pieces: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Pre-tokenize ``text`` with ``pattern`` and add ``token_ids``, the BPE ranks in ``pieces``.

    No special tokens are added. Null or empty text produces an empty array. Rows are encoded
    independently, so document IDs and duplicates have no effect. Empty input gives empty output.
    """
    model = serialize_model(pieces)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for texts in batches:
            pre_tokens = [
                pa.array(matches, pa.string()) for matches in _split(texts, pattern)
            ]
            dict_array = pa.concat_arrays(pre_tokens).dictionary_encode()
            ids = _encode_pre_tokens(processor, dict_array.dictionary).take(
                dict_array.indices
            )
            offsets = ids.offsets.take(
                lengths_to_offsets([len(row) for row in pre_tokens])
            )
            yield pa.ListArray.from_arrays(offsets, ids.values)

    return docs.withColumn("token_ids", encode_udf(valid_text()))


def decode(df: DataFrame, pieces: Sequence[bytes]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or out-of-vocabulary ID.
    """
    model = serialize_model(pieces)

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        mapped_pieces = processor.id_to_piece(list(range(processor.unk_id())))
        piece_bytes = pa.array(
            [_from_characters(piece) for piece in mapped_pieces], pa.binary()
        )
        for id_lists in batches:
            ids = id_lists.flatten()
            in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(piece_bytes)))
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            parts = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()),
                piece_bytes.take(pc.if_else(in_vocab, ids, None)),
                mask=id_lists.is_null(),
            )
            yield pc.binary_join(parts, b"")

    return df.withColumn("decoded", decode_udf("token_ids"))


def serialize_model(pieces: Sequence[bytes]) -> bytes:
    """Serialize a SentencePiece BPE model with ranks as IDs and an unused ``<unk>`` piece last."""
    entries = [
        _encode_field(_PIECE_TEXT, _to_characters(piece).encode())
        + _encode_field(_PIECE_SCORE, float(-rank))
        for rank, piece in enumerate(pieces)
    ]
    entries.append(
        _encode_field(_PIECE_TEXT, b"<unk>") + _encode_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    normalizer_spec = _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_field(flag, 0)
        for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    )
    return (
        b"".join(_encode_field(_MODEL_PIECE, entry) for entry in entries)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _TYPE_BPE))
        + _encode_field(_MODEL_NORMALIZER, normalizer_spec)
    )


def _split(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each text.

    The faster ``regex`` module classifies newly added Unicode characters as letters before
    tokenizers do, so the rare text containing one falls back to the ``tokenizers`` regex engine.
    """
    fast_regex = regex.compile(pattern)
    fallback = Split(Regex(pattern), "removed", invert=True)
    new_unicode_mask = pc.match_substring_regex(texts, _NEW_UNICODE_CHARACTER)
    for text, has_new_unicode in zip(texts.to_pylist(), new_unicode_mask.to_pylist()):
        if has_new_unicode:
            yield [match for match, _ in fallback.pre_tokenize_str(text)]
        else:
            yield fast_regex.findall(text, concurrent=False)


def _encode_pre_tokens(
    processor: sentencepiece.SentencePieceProcessor, pre_tokens: pa.Array
) -> pa.Array:
    """Return the token IDs of each pre-token.

    A pre-token found in the vocabulary maps to a single ID, even if no merge sequence produces it.
    """
    data, offsets = flatten_bytes(pre_tokens)
    characters = (data.astype("<u2") + _FIRST_CHARACTER).tobytes().decode("utf-16-le")
    mapped = [characters[start:stop] for start, stop in pairwise(offsets.tolist())]
    unk_id = processor.unk_id()
    encodings = zip(
        processor.piece_to_id(mapped), processor.encode(mapped, num_threads=1)
    )
    ids = [
        bpe_ids if piece_id == unk_id else [piece_id] for piece_id, bpe_ids in encodings
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _to_characters(piece: bytes) -> str:
    # SentencePiece rejects empty pieces, which some rank files use as placeholders.
    return piece.decode("latin-1").translate(_BYTE_TO_CHARACTER) or "<empty>"


def _from_characters(mapped_piece: str) -> bytes:
    return (
        mapped_piece.removeprefix("<empty>")
        .translate(_CHARACTER_TO_BYTE)
        .encode("latin-1")
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
