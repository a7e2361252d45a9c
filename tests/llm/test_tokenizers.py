import hashlib
import random
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from clickmill.llm import queries
from clickmill.llm.batches import rebatch_by_bytes
from clickmill.llm.pieces import PieceCache, resolve_tokenizer_path
from clickmill.llm.prefix_table import PrefixTable
from clickmill.llm.sentence_pieces import PieceModel, SentencePieces, encode_documents
from clickmill.llm.token_counts import (
    TokenizersCounter,
    SentencePieceCounter,
    count_tokens,
)
from tests.llm.support import EDGE_CASE_ROWS, sort_rows
from tests.support.tables import values

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x00\x1c\x85\xa0 　▁'.,1é家😀�ſ",
    *(
        "  ",
        " " * 17,
        "the",
        "'s",
        "'ll",
        "aaa",
        "<|endoftext|>",
        "<|",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        ");\r",
    ),
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
    ).map("".join),
    max_size=12,
)
many_examples = settings(max_examples=300, deadline=None, database=None)


@cache
def piece_library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )


@cache
def piece_model():
    return PieceModel(resolve_tokenizer_path(queries.PIECE_MODEL).read_bytes())


@cache
def library_counter(name):
    if name.endswith(".model"):
        return lambda text: len(piece_library().encode(text))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def byte_counter():
    return TokenizersCounter(
        resolve_tokenizer_path(queries.BYTE_VOCABULARY).read_bytes()
    )


@cache
def model_counter_and_library(squeezes_blanks):
    model = ModelProto.FromString(
        resolve_tokenizer_path(queries.PIECE_MODEL).read_bytes()
    )
    model.normalizer_spec.remove_extra_whitespaces = squeezes_blanks
    return SentencePieceCounter(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


def reference_bpe_merge(text, scores):
    tokens = list(text)
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(tokens))
        if a + b in scores
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


def test_batches_are_balanced_by_bytes():
    texts = ["x" * size for size in (0, 68, 68, 68, 5000, 168, 68, 0)]
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())})
        for chunk in (texts[:2], [], texts[2:])
    ]
    rebatched = [batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, 200)]
    assert rebatched == [texts[:3], texts[3:5], texts[5:6], texts[6:]]


def test_full_cache_evicts_entries_and_returns_correct_results():
    cache_misses = []

    def compute_lengths(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(map(len, pieces.to_pylist()), pa.int64())

    piece_cache = PieceCache(compute_lengths, pa.int64(), limit=400, at_once=2)
    for length in range(2, 40):
        assert piece_cache(pa.array([b"a", b"b" * length, b"a"])).to_pylist() == [
            1,
            length,
            1,
        ]
    piece_cache(pa.array([b"b" * 20]))
    assert (cache_misses.count(b"a"), cache_misses.count(b"b" * 20)) == (1, 2)


@many_examples
@given(TEXTS)
def test_splitting_preserves_token_counts(texts):
    counts = byte_counter()(pa.array(texts, pa.string())).to_pylist()
    assert counts == list(map(library_counter(queries.BYTE_VOCABULARY), texts))


@many_examples
@given(TEXTS, st.booleans())
def test_sentencepiece_counts_match_reference_with_and_without_splitting(
    texts, squeezes_blanks
):
    counter, reference = model_counter_and_library(squeezes_blanks)
    assert counter(pa.array(texts, pa.string())).to_pylist() == [
        len(reference.encode(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "name", [queries.BYTE_VOCABULARY, "word_bpe_49k.json", queries.PIECE_MODEL]
)
def test_edge_case_token_counts_match_reference(odd_docs, name):
    counts = [
        (n, len((text or "").encode()), library_counter(name)(text or ""))
        for n, text in EDGE_CASE_ROWS
    ]
    assert values(count_tokens(odd_docs, resolve_tokenizer_path(name), 1)) == sort_rows(
        (*row, row[2] > 1) for row in counts
    )


def test_prefix_table_matches_reference_bpe_including_tied_scores():
    rng = random.Random(1)
    for _ in range(300):
        merges = {
            "".join(rng.choices("abc", k=rng.randint(2, 4))): rng.randrange(5)
            for _ in range(25)
        }
        scores = dict.fromkeys("abc", 0) | merges
        table = PrefixTable(scores)
        for text in ("".join(rng.choices("aabbc?", k=length)) for length in range(20)):
            assert table.tokens(text) == reference_bpe_merge(text, scores)


@many_examples
@given(TEXTS, st.booleans(), st.booleans())
def test_encode_matches_sentencepiece(texts, add_bos, add_eos):
    encoded = (
        piece_model().encode(pa.array(texts, pa.string()), add_bos, add_eos).to_pylist()
    )
    assert encoded == [
        piece_library().encode(text, add_bos=add_bos, add_eos=add_eos) for text in texts
    ]


@many_examples
@given(st.data())
def test_decode_matches_sentencepiece(data):
    byte_fallback_ids = [
        3 + byte for byte in " \0é家😀▁".encode() + b"\xff\xc0\xed\xa0"
    ]
    edge_case_ids = st.sampled_from(
        [
            0,
            1,
            2,
            *map(piece_library().piece_to_id, ["▁", "▁▁", "▁the"]),
            *byte_fallback_ids,
        ]
    )
    sequences = data.draw(
        st.lists(
            st.lists(edge_case_ids | st.integers(0, 31_999), max_size=8), max_size=6
        )
    )
    decoded = (
        piece_model().decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist()
    )
    assert decoded == [piece_library().decode(ids) if ids else "" for ids in sequences]


def test_rejects_out_of_range_ids_and_unsupported_model_types():
    with pytest.raises(ValueError, match="ids must lie"):
        piece_model().decode(pa.array([np.array([32_000], np.int32)]))
    model = ModelProto.FromString(
        resolve_tokenizer_path(queries.PIECE_MODEL).read_bytes()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="merge type"):
        PieceModel(model.SerializeToString())


def test_edge_case_rows_round_trip(spark, odd_docs):
    tokenizer = SentencePieces(spark, resolve_tokenizer_path(queries.PIECE_MODEL))
    encoded = [
        (doc_id, piece_library().encode(text or "", add_eos=True))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert values(
        encode_documents(odd_docs, tokenizer).withColumn(
            "text", tokenizer.decode("ids")
        )
    ) == sort_rows(
        (doc_id, ids, piece_library().decode(ids)) for doc_id, ids in encoded
    )
    null_ids_df = spark.createDataFrame(
        [(None,), ([None, 272, None],)], "ids array<int>"
    )
    assert values(null_ids_df.select(tokenizer.decode("ids"))) == ["", "the"]


def test_counts_invalid_utf8_as_replacement_characters(spark):
    # The text intentionally contains invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    expected = library_counter(queries.BYTE_VOCABULARY)("a�b")
    assert values(
        count_tokens(docs_df, resolve_tokenizer_path(queries.BYTE_VOCABULARY), 9)
    ) == [(1, 3, expected, False)]


def test_empty_input(spark, no_docs):
    assert count_tokens(
        no_docs, resolve_tokenizer_path(queries.BYTE_VOCABULARY), 1
    ).isEmpty()
    assert encode_documents(
        no_docs, SentencePieces(spark, resolve_tokenizer_path(queries.PIECE_MODEL))
    ).isEmpty()


def test_sample_corpus_token_counts_match_reference(spark, corpus_dir, corpus):
    counts = [
        (doc_id, len(text.encode()), library_counter(queries.BYTE_VOCABULARY)(text))
        for doc_id, text in corpus
    ]
    assert values(queries.token_counts(spark, corpus_dir)) == [
        (*row, row[2] > 512) for row in counts
    ]


def test_sample_corpus_round_trip_matches_reference(spark, corpus_dir, corpus):
    def compute_digests(ids):
        texts = " ".join(map(str, ids)), piece_library().decode(ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (doc_id, *compute_digests(piece_library().encode(text, add_eos=True)))
        for doc_id, text in corpus
    ]
    assert values(queries.piece_round_trips(spark, corpus_dir)) == expected
