import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelmart.llm import packing
from funnelmart.llm.token_store import write_token_store
from funnelmart.llm.tokenizing import CachingEncoder, resolve_tokenizer_path
from funnelmart.llm.wavelet import WaveletMatrix
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, collect_tuples

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
SMALL_CACHE_ENCODER = CachingEncoder(
    Path(TOKENIZER_PATH).read_text(encoding="utf-8"), memo_bytes=2000
)
EOS_TOKEN_ID = 2
ROWS = [*EDGE_CASE_ROWS, *((100 + n, generate_text(n, n)) for n in range(150))]
TEXT_FRAGMENTS = [
    *"aé日😀'sl1.  \n\t\r\x1c\x85\xa0    　",
    "'ll",
    "the",
    "<|endoftext|>",
]


def encode_with_eos(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = SMALL_CACHE_ENCODER.encode(pa.array(["sliced off", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == [
        encode_with_eos(text)[:-1] for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    ids, _ = CachingEncoder(Path(path).read_text(encoding="utf-8")).encode(
        pa.array([generate_text(1)])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(path)
        .encode(generate_text(1), add_special_tokens=False)
        .ids
    )


@pytest.mark.parametrize(
    ("length", "variety"),
    [(1, 1), (512, 2), (513, 256), (5000, 257), (200_000, 90_000)],
)
def test_wavelet_access_rank_and_select_match_linear_scan(length, variety):
    ids = (
        np.random.default_rng(length).integers(7, 7 + variety, length).astype(np.uint32)
    )
    matrix = WaveletMatrix.build(ids)
    positions = np.arange(length + 1)
    assert (matrix.decode() == ids).all() and (
        matrix.access(positions[:-1]) == ids
    ).all()
    assert not matrix.rank(3, positions).any()
    for token in ids[[0, -1]]:
        token_positions = np.flatnonzero(ids == token)
        assert (
            matrix.rank(token, positions) == token_positions.searchsorted(positions)
        ).all()
        assert (
            matrix.select(token, np.arange(len(token_positions))) == token_positions
        ).all()


def test_token_store_round_trips_documents_and_supports_index_queries(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store = write_token_store(
        documents(spark, ROWS),
        str(tmp_path / "store"),
        TOKENIZER_PATH,
        EOS_TOKEN_ID,
        shard_bytes=8000,
    )
    stream, expected = [], []
    for doc_id, text in sorted(
        ROWS, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        ids = encode_with_eos(text)
        expected.append((doc_id, len(stream), len(ids), as_bytes(ids)))
        stream += [(token, doc_id, offset) for offset, token in enumerate(ids)]
    counts = Counter(token for token, *_ in stream)
    period_id = TOKENIZER.token_to_id(".")

    assert_rows_equal(store.documents(), expected)
    assert_rows_equal(
        store.tokens(900, 9000),
        [(position, stream[position][0]) for position in range(900, 9000)],
    )
    assert store.tokens(len(stream), len(stream) + 5).isEmpty()
    assert_rows_equal(
        store.counts([EOS_TOKEN_ID, period_id, 60_000]),
        [(EOS_TOKEN_ID, counts[EOS_TOKEN_ID]), (period_id, counts[period_id])],
    )
    assert_rows_equal(
        store.occurrences(period_id),
        [
            (n, *location)
            for n, (token, *location) in enumerate(stream)
            if token == period_id
        ],
    )
    assert (
        len(list((tmp_path / "store/shards").glob("part-*")))
        == store.manifest().count()
        > 8
    )


def test_empty_input_produces_empty_store_and_no_chunks(spark, tmp_path):
    empty_df = documents(spark, [])
    assert (
        write_token_store(
            empty_df, str(tmp_path / "store"), TOKENIZER_PATH, EOS_TOKEN_ID
        )
        .documents()
        .isEmpty()
    )
    assert packing.pack(
        packing.chunk_documents(empty_df, TOKENIZER_PATH, EOS_TOKEN_ID, 64), 64
    ).isEmpty()


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            index
            for index, used in enumerate(sequence_lengths)
            if used + length <= capacity
        ]
        if candidates:
            sequence_lengths[
                max(candidates, key=sequence_lengths.__getitem__)
            ] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_reference_best_fit(histogram):
    sequence_lengths = Counter()
    for slots in packing.plan_best_fit(histogram, 24):
        for slot_index in range(slots.last_rank - slots.first_rank + 1):
            sequence_id = slots.first_sequence + slot_index // slots.per_sequence
            assert (
                sequence_lengths[sequence_id]
                == slots.first_offset + slot_index % slots.per_sequence * slots.length
            )
            sequence_lengths[sequence_id] += slots.length
    assert sorted(sequence_lengths.values()) == reference_best_fit(
        Counter(histogram).elements(), 24
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    assert (
        len(
            packing.plan_best_fit(
                {length: rng.randint(1, 10**12) for length in range(1, 1025)}, 1024
            )
        )
        < 5000
    )


def test_packed_sequences_contain_each_chunk_once_without_gaps(spark):
    expected = []
    for doc_id, text in ROWS:
        ids = encode_with_eos(text)
        boundaries = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        spans = enumerate(zip(boundaries, boundaries[1:], strict=False))
        expected += [
            (doc_id, n, start, end - start, as_bytes(ids[start:end]))
            for n, (start, end) in spans
        ]
    packed_df = packing.pack(
        packing.chunk_documents(
            documents(spark, ROWS), TOKENIZER_PATH, EOS_TOKEN_ID, 256
        ),
        256,
    )
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)

    sequences = dict(
        collect_tuples(
            packing.assemble_sequences(packed_df).select("sequence_id", "token_ids")
        )
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == reference_best_fit(
        [row[3] for row in expected], 256
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, offset, ids in collect_tuples(
        packed_df.select("sequence_id", "offset", "token_ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_pack_preserves_columns_on_name_collision_and_rejects_invalid_lengths(spark):
    packed_df = packing.pack(documents(spark, [(2,)] * 3, "length int"), 4)
    assert_rows_equal(
        packed_df.select("rank", "sequence_id", "offset"),
        [("rank", 0, 0), ("rank", 0, 2), ("rank", 1, 0)],
    )
    for length in (None, 5):
        with pytest.raises(ValueError, match="length"):
            packing.pack(documents(spark, [(length,)], "length int"), 4)
