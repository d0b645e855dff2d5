"""Encode text to SentencePiece ids and decode ids back to text. Neither operation requires a shuffle."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from landloom.llm.columns import annotate, column, sanitize_utf8
from landloom.llm.kernels.pieces import SPACE_MARKER, PieceModel

_Piece = ModelProto.SentencePiece


def load_piece_model(model_file: str) -> PieceModel:
    """Load a unigram or BPE SentencePiece model from a local file.

    Raises ``ValueError`` for other model types, user-defined or unused pieces, or ``treat_whitespace_as_suffix``.
    """
    model_bytes = Path(model_file).read_bytes()
    model = ModelProto.FromString(model_bytes)
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer_spec.treat_whitespace_as_suffix
        or any(
            piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
        )
    ):
        raise ValueError(
            f"{model_file} uses features of SentencePiece that are not supported"
        )

    pieces = {}
    surface_forms = []
    byte_ids = {}
    unknown_id = 0
    for piece_id, piece in enumerate(model.pieces):
        surface_form = b""
        if piece.type == _Piece.NORMAL:
            text = piece.piece.replace(SPACE_MARKER, " ")
            pieces[text], surface_form = (piece_id, piece.score), text.encode()
        elif piece.type == _Piece.BYTE:
            surface_form = bytes.fromhex(piece.piece[3:5])
            byte_ids[surface_form] = piece_id
        elif piece.type == _Piece.UNKNOWN:
            unknown_id = piece_id
            surface_form = trainer_spec.unk_surface.encode()
        surface_forms.append(surface_form)
    needs_normalizer = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        pieces=pieces,
        spellings=surface_forms,
        unknown_id=unknown_id,
        byte_ids=[piece_id for _, piece_id in sorted(byte_ids.items())],
        merges=trainer_spec.model_type == TrainerSpec.BPE,
        adds_space=normalizer_spec.add_dummy_prefix,
        normalizer=(
            SentencePieceProcessor(model_proto=model_bytes)
            if needs_normalizer
            else None
        ),
    )


def encode_pieces(
    documents: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text without truncation, adding or replacing ``piece_ids``, ``n_pieces`` and ``lossless``.

    ``lossless`` is true if the ids decode back to the text. The ids match the SentencePiece library's, with one
    exception for models without normalization: a literal U+2581 is encoded as byte pieces rather than treated as a
    space, so that it survives the round trip.

    Null or empty text produces no ids. Invalid UTF-8 is read as U+FFFD. All rows are kept, including duplicates.
    """

    def encode(texts: pa.Array) -> tuple[pa.Array, ...]:
        ids = model.encode(texts)
        return (
            ids,
            ids.value_lengths(),
            pc.equal(model.decode(ids), texts.cast(pa.large_binary()).fill_null(b"")),
        )

    return annotate(
        documents,
        "piece_ids array<int>, n_pieces bigint, lossless boolean",
        encode,
        sanitize_utf8(text_col),
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode each array of piece ids, adding or replacing the ``text`` column.

    A null or empty array decodes to an empty string. Control ids are skipped, null or out-of-vocabulary ids decode
    to the unknown piece, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    decoded_df = annotate(
        df,
        "text binary",
        lambda ids: [model.decode(ids)],
        column(ids_col).cast("array<bigint>"),
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
