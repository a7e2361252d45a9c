"""Token counting with each tokenizer's native library, returning only the counts.

Rows are rebatched by byte size. Texts are split at boundaries that no token can cross, so cost stays linear in text
length and each task encodes a distinct piece only once. No shuffle is required.
"""

from __future__ import annotations

import json
import os
import string
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from clickmill.llm.batches import (
    WHITESPACE,
    TextSegments,
    build_byte_mask,
    lengths_to_offsets,
    make_text_udf,
)
from clickmill.llm.corpus import text_bytes, to_valid_utf8
from clickmill.llm.pieces import PieceCache, cut_pieces
from clickmill.llm.sentence_pieces import PieceModel, find_unmet_requirements

_BATCH_BYTES = 4 << 20
_MAX_SPACE_CODE_POINT = 0x3000
_NO_BOUNDARIES = np.zeros((256, 256), bool)


def token_count(
    spark: SparkSession, text: Column | str, tokenizer_path: Path
) -> Column:
    """Return the number of tokens in `text`, using a `tokenizers` (.json) or `sentencepiece` (.model) file.

    No special tokens are added, and nothing is truncated or padded. A null text is treated as empty.
    """
    counter_cls = {".json": TokenizersCounter, ".model": SentencePieceCounter}.get(
        tokenizer_path.suffix
    )
    if counter_cls is None:
        raise ValueError(f"{tokenizer_path.name} is neither a .json nor a .model file")
    model_broadcast = spark.sparkContext.broadcast(tokenizer_path.read_bytes())
    return make_text_udf(
        lambda: counter_cls(model_broadcast.value), "long", _BATCH_BYTES
    )(to_valid_utf8(text))


def count_tokens(docs: DataFrame, tokenizer_path: Path, max_tokens: int) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens` and `over_limit` flag. Both counts are 0 for null texts."""
    return docs.select(
        "doc_id",
        F.octet_length(text_bytes()).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, "text", tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > max_tokens)


class TokenizersCounter:
    """Counts tokens with the Hugging Face `tokenizers` library."""

    def __init__(self, model_bytes: bytes) -> None:
        # Disable parallelism because each Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._boundaries = find_safe_boundaries(json.loads(model_bytes))
        self._lengths = PieceCache(self._encode, pa.int32())

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _sum_tokens_by_text(
            cut_pieces(texts, self._boundaries), self._lengths, len(texts)
        )

    def _encode(self, pieces: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            pieces.view(pa.string()).tolist(), add_special_tokens=False
        )
        return pa.array(map(len, encodings), pa.int32())


class SentencePieceCounter:
    """Counts tokens with the `sentencepiece` library. Texts are split only if `PieceModel` supports the model."""

    def __init__(self, model_bytes: bytes) -> None:
        model = ModelProto.FromString(model_bytes)
        if find_unmet_requirements(model):
            self._cut = partial(cut_pieces, boundaries=_NO_BOUNDARIES)
        else:
            self._cut = PieceModel(model_bytes).cut
            # Only a text's first piece needs the dummy prefix, and it already has one.
            model.normalizer_spec.add_dummy_prefix = False
        self._processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._lengths = PieceCache(self._encode, pa.int32())

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _sum_tokens_by_text(self._cut(texts), self._lengths, len(texts))

    def _encode(self, pieces: pa.Array) -> pa.Array:
        return pa.array(
            map(
                len,
                self._processor.encode(
                    pieces.view(pa.string()).tolist(), num_threads=1
                ),
            ),
            pa.int32(),
        )


def _sum_tokens_by_text(
    pieces: TextSegments, count_cache: PieceCache, num_texts: int
) -> pa.Array:
    token_offsets = lengths_to_offsets(count_cache(pieces.values).to_numpy())
    return pa.array(np.diff(token_offsets[pieces.offsets(num_texts)]))


def find_safe_boundaries(config: dict) -> np.ndarray:
    """Return a mask of the byte pairs between which a text can be split without changing its tokens.

    The byte-level pre-tokenizer splits where letters or digits are followed by punctuation, and where non-whitespace
    is followed by whitespace; it uses no lookbehind. Other tokenizers get no boundaries, so texts are not split.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or is_context_sensitive
    ):
        return _NO_BOUNDARIES
    spaces = filter(str.isspace, map(chr, range(_MAX_SPACE_CODE_POINT + 1)))
    may_end_space = np.isin(np.arange(256), [space.encode()[-1] for space in spaces])
    boundaries = np.outer(~may_end_space, WHITESPACE)
    boundaries |= np.outer(
        build_byte_mask(string.ascii_letters + string.digits),
        build_byte_mask(string.punctuation),
    )
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            boundaries[pair] = False
    return boundaries
