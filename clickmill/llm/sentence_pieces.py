"""Encode and decode text with a SentencePiece BPE model, matching the output of the SentencePiece library.

Texts are pre-tokenized by splitting between characters that are never adjacent in a token. Each distinct piece is
tokenized by a `PrefixTable` once per task, and the rest is vectorized over Arrow batches. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clickmill.llm.batches import (
    UTF8_START_BYTES,
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    make_text_udf,
)
from clickmill.llm.corpus import to_valid_utf8
from clickmill.llm.pieces import PieceCache, cut_pieces
from clickmill.llm.prefix_table import PrefixTable

_PieceType = ModelProto.SentencePiece
_SPACE_MARKER = "▁"
_IDS_TYPE = pa.list_(pa.int32())
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")
_ID_CHUNK_SIZE = 1 << 20


def find_unmet_requirements(model: ModelProto) -> list[str]:
    """Return the `PieceModel` requirements that the model does not meet."""
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    piece_types = {piece.type for piece in model.pieces}
    requirements = {
        "be of the merge type": trainer_spec.model_type == TrainerSpec.BPE,
        "fall back to bytes": trainer_spec.byte_fallback,
        "leave characters as they are": not normalizer_spec.precompiled_charsmap,
        "keep all blanks": normalizer_spec.escape_whitespaces
        and not normalizer_spec.remove_extra_whitespaces,
        "put blanks before words": not trainer_spec.treat_whitespace_as_suffix,
        "have no user-defined or unused pieces": piece_types.isdisjoint(
            {_PieceType.USER_DEFINED, _PieceType.UNUSED}
        ),
    }
    return [requirement for requirement, is_met in requirements.items() if not is_met]


class PieceModel:
    """A SentencePiece model as used by language models: BPE with byte fallback and no normalization."""

    def __init__(self, model_bytes: bytes) -> None:
        self._model = ModelProto.FromString(model_bytes)
        if unmet := find_unmet_requirements(self._model):
            raise ValueError(f"the model must {' and '.join(unmet)}")
        self._kinds = np.array([piece.type for piece in self._model.pieces])
        self._prefix = " " if self._model.normalizer_spec.add_dummy_prefix else ""
        self._texts = [
            piece.piece.replace(_SPACE_MARKER, " ") for piece in self._model.pieces
        ]
        self._ids = {
            self._texts[i]: i
            for i in np.flatnonzero(self._kinds == _PieceType.NORMAL).tolist()
        }
        self._byte_ids = {
            int(self._texts[i][1:-1], 16): i
            for i in np.flatnonzero(self._kinds == _PieceType.BYTE).tolist()
        }
        self._piece_ids = PieceCache(self._encode_pieces, _IDS_TYPE)

    def cut(self, texts: pa.Array) -> Parts:
        """Prepend the model's dummy prefix to each non-empty text and split at boundaries that no token can span."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
        texts = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_join_element_wise(self._prefix, texts, ""),
        )
        return cut_pieces(texts, self._boundaries)

    def encode(
        self, texts: pa.Array, add_bos: bool = False, end: bool = False
    ) -> pa.Array:
        """Return the token ids of each text. `add_bos` prepends the BOS id and `end` appends the EOS id."""
        pieces = self.cut(texts)
        encoded = self._piece_ids(pieces.values)
        ids = encoded.flatten().to_numpy()
        offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())[
            pieces.offsets(len(texts))
        ]
        if add_bos:
            ids = np.insert(ids, offsets[:-1], self._model.trainer_spec.bos_id)
            offsets += np.arange(len(offsets))
        if end:
            ids = np.insert(ids, offsets[1:], self._model.trainer_spec.eos_id)
            offsets += np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to text. Each byte token that is not part of valid UTF-8 becomes U+FFFD."""
        ids = sequences.flatten().to_numpy()
        offsets = lengths_to_offsets(sequences.value_lengths().to_numpy())
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            raise ValueError(f"ids must lie between 0 and {len(self._kinds) - 1}")
        non_control_positions = np.append(
            np.flatnonzero(self._kinds[ids] != _PieceType.CONTROL), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        surface_ids = ids.copy()
        surface_ids[first_positions[first_positions < offsets[1:]]] += len(self._kinds)
        surfaces = self._surfaces.take(surface_ids)
        data, byte_offsets = to_byte_buffer(
            self._with_characters(
                surfaces, self._kinds[ids] == _PieceType.BYTE, offsets
            )
        )
        return from_byte_buffer(data, byte_offsets[offsets]).view(pa.string())

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(
            {
                token: self._model.pieces[token_id].score
                for token, token_id in self._ids.items()
            }
        )

    @cached_property
    def _boundaries(self) -> np.ndarray:
        data, offsets = to_byte_buffer(pa.array(self._ids))
        is_same_token = np.diff(offsets_to_segment_ids(offsets)) == 0
        boundaries = np.tile(UTF8_START_BYTES, (256, 1))
        boundaries[data[:-1][is_same_token], data[1:][is_same_token]] = False
        return boundaries

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The surface bytes of every token id, followed by the start-of-text variants without the dummy prefix."""
        surfaces = [b""] * len(self._kinds)
        surfaces[self._model.trainer_spec.unk_id] = (
            self._model.trainer_spec.unk_surface.encode()
        )
        for byte, token_id in self._byte_ids.items():
            surfaces[token_id] = bytes([byte])
        start_surfaces = surfaces.copy()
        for token, token_id in self._ids.items():
            surfaces[token_id], start_surfaces[token_id] = (
                token.encode(),
                token.removeprefix(self._prefix).encode(),
            )
        return pa.array(surfaces + start_surfaces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for piece in pieces.view(pa.string()).tolist():
            for token in self._table.tokens(piece):
                if token in self._ids:
                    ids.append(self._ids[token])
                else:
                    ids.extend(self._byte_ids[byte] for byte in token.encode())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    @staticmethod
    def _with_characters(
        surfaces: pa.Array, is_byte: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Replace invalid UTF-8 bytes with U+FFFD within each run of consecutive byte tokens."""
        positions = np.flatnonzero(is_byte)
        run_starts = np.flatnonzero(
            (np.diff(positions, prepend=-1) > 1) | np.isin(positions, offsets)
        )
        # Separate the runs with a zero byte, which does not correspond to any token position.
        runs = (
            np.insert(to_byte_buffer(surfaces.take(positions))[0], run_starts, 0)
            .tobytes()
            .decode(errors="surrogateescape")
        )
        if not _SURROGATE_ESCAPE.search(runs):
            return surfaces
        marked_bytes = np.frombuffer(
            _SURROGATE_ESCAPE.sub("\udcff", runs).encode(errors="surrogateescape"),
            np.uint8,
        )
        is_invalid = np.zeros(len(surfaces), bool)
        is_invalid[np.insert(positions, run_starts, 0)[marked_bytes == 0xFF]] = True
        return pc.if_else(is_invalid, "�".encode(), surfaces)


class SentencePieces:
    """Column functions for a model file. It is broadcast, so executors don't need it. Rejects unsupported models."""

    def __init__(self, spark: SparkSession, model_file: Path) -> None:
        model_bytes = model_file.read_bytes()
        PieceModel(model_bytes)
        self._content = spark.sparkContext.broadcast(model_bytes)

    def encode(
        self, text: Column | str, add_bos: bool = False, end: bool = False
    ) -> Column:
        """Encode a text to token ids. Null or empty text gives only the requested BOS (`add_bos`) and EOS (`end`)."""
        broadcast_model = self._content

        def make_encoder():
            model = PieceModel(broadcast_model.value)
            return lambda texts: model.encode(texts, add_bos, end)

        return make_text_udf(make_encoder, "array<int>")(to_valid_utf8(text))

    def round_trip(
        self, text: Column | str, add_bos: bool = False, end: bool = False
    ) -> Column:
        """Return a struct of token `ids` and their `decoded` text. Unlike separate calls, uses one Python worker."""
        broadcast_model = self._content

        def make_round_trip():
            model = PieceModel(broadcast_model.value)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = model.encode(texts, add_bos, end)
                return pa.StructArray.from_arrays(
                    [ids, model.decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return make_text_udf(make_round_trip, "ids array<int>, decoded string")(
            to_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Null ids are skipped, and a null array gives an empty string."""
        broadcast_model = self._content

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = PieceModel(broadcast_model.value)
            for sequences in map(_drop_null_ids, batches):
                chunk_ids = sequences.offsets.to_numpy()[:-1] // _ID_CHUNK_SIZE
                _, starts, counts = np.unique(
                    chunk_ids, return_index=True, return_counts=True
                )
                yield from map(model.decode, map(sequences.slice, starts, counts))

        return F.arrow_udf(decode_batches, "string")(ids)


def encode_documents(
    docs: DataFrame, tokenizer: SentencePieces, add_bos: bool = False, end: bool = True
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its text."""
    return docs.select("doc_id", tokenizer.encode("text", add_bos, end).alias("ids"))


def _drop_null_ids(sequences: pa.Array) -> pa.ListArray:
    ids = sequences.flatten()
    offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
    if ids.null_count:
        offsets = lengths_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.drop_null())
