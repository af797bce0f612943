import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from knotwork.llm import jobs
from knotwork.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from knotwork.llm.token_planes import (
    decode_chunk,
    encode_chunk,
    read_documents,
    read_token_range,
    write_token_planes,
)
from knotwork.llm.tokenizing import ID_TYPE, WordEncoder, tokenizer_path
from knotwork.sources.store import read_table
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe

WORDS = tokenizer_path("word_bpe_49k.json")
BYTES = tokenizer_path("byte_bpe_50k.json")
FRAGMENTS = [
    *"ab Z1,.'\n\t\r!×é\u00a0\u0301\u2003\u0085Σ漢😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def reference_token_ids(path: str, texts, eos_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def unpack_token_ids(binary: bytes) -> list[int]:
    return np.frombuffer(binary, ID_TYPE).tolist()


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_per_word_encoding_matches_full_text_encoding(path):
    encoder = WordEncoder(Path(path).read_text())
    tokenizer = Tokenizer.from_file(path)
    assert encoder.by_word

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = WordEncoder(tokenizer.to_str())
    assert not encoder.by_word
    assert (
        encoder.encode(pa.array(["a, b.\nc"]))[0].tolist()
        == tokenizer.encode("a, b.\nc").ids
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("ids", [[0], [0] * 9, [2**32 - 1, 0, 5], list(range(70_001))])
def test_chunk_round_trips(ids, plane_bits):
    chunk = encode_chunk(np.array(ids, ID_TYPE), plane_bits)
    decoded, end = decode_chunk(pa.BufferReader(b"xx" + chunk), 2)
    assert (decoded.tolist(), end) == (ids, len(chunk) + 2)


def test_corrupted_chunk_raises_error():
    chunk = encode_chunk(np.array([1, 2, 3], ID_TYPE), 8)
    # Deliberately corrupt the last token ID.
    with pytest.raises(OSError, match="damaged"):
        decode_chunk(pa.BufferReader(chunk[:-1] + b"\x07"), 0)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_documents_round_trip_through_token_files(
    spark, tmp_path, plane_bits
):
    rows, folder = edge_case_rows(), str(tmp_path)
    write_token_planes(documents(spark, rows), folder, WORDS, 2, 100, plane_bits)
    stored = read_documents(spark, folder).orderBy("start").collect()
    expected = zip(
        rows, reference_token_ids(WORDS, [row[1] for row in rows], 2), strict=True
    )
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in stored
    ) == Counter((row[0], *ids) for row, ids in expected)
    assert [row.doc_id for row in stored] == [-5, 1, 1, 1, 2, 3, 4, 2**62, None, None]
    lengths = [len(unpack_token_ids(row.ids)) for row in stored]
    assert [row.start for row in stored] == [0, *accumulate(lengths)][:-1]

    all_token_ids = unpack_token_ids(b"".join(row.ids for row in stored))
    parts = read_token_range(spark, folder, 150, 1234).orderBy("start").collect()
    assert (
        unpack_token_ids(b"".join(part.ids for part in parts))
        == all_token_ids[150:1234]
    )


def test_empty_token_output_ignores_orphaned_files_and_rejects_overwrite(
    spark, tmp_path
):
    (tmp_path / "planes").mkdir()
    (tmp_path / "planes" / "part-00000000-lost.bin").write_bytes(b"half a chunk")
    write_token_planes(documents(spark, []), str(tmp_path), WORDS, 2)
    assert read_documents(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_planes(documents(spark, []), str(tmp_path), WORDS, 2)


def test_token_job_round_trips_all_documents(spark, small_folder, tmp_path):
    docs = read_table(spark, small_folder, "documents").orderBy("doc_id").collect()
    ids = reference_token_ids(WORDS, [doc.text for doc in docs], 2)
    starts = accumulate(map(len, ids), initial=0)
    assert row_multiset(
        jobs.token_planes(spark, small_folder, str(tmp_path))
    ) == Counter(
        (
            doc.doc_id,
            next(starts),
            len(doc_tokens),
            zlib.crc32(np.array(doc_tokens, ID_TYPE)),
        )
        for doc, doc_tokens in zip(docs, ids, strict=True)
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("planes/*")) < 2 * sum(
        map(len, ids)
    )


def test_packs_edge_case_documents_without_token_loss_or_gaps(spark):
    rows = edge_case_rows() + [(10 + n, random_text(n, 3 * n), "a") for n in range(60)]
    pieces = split_into_pieces(documents(spark, rows), BYTES, 0, 256)
    packed = pack_pieces(
        pieces, SequenceCapacity(tokens=256, documents=4), group_size=100
    )
    expected = Counter()
    for row, ids in zip(
        rows, reference_token_ids(BYTES, [row[1] for row in rows], 0), strict=True
    ):
        for piece, end in enumerate(reversed(range(len(ids), 0, -256))):
            start = max(end - 256, 0)
            binary = np.array(ids[start:end], ID_TYPE).tobytes()
            expected[row[0], piece, start, end - start, binary] += 1
    assert row_multiset(packed, "doc_id", "piece", "start", "length", "ids") == expected

    pieces_by_sequence = defaultdict(list)
    for piece in packed.orderBy("offset").collect():
        pieces_by_sequence[piece.sequence_id].append(piece)
    for sequence in assemble_sequences(packed).collect():
        sequence_pieces = pieces_by_sequence.pop(sequence.sequence_id)
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert (
            sequence.offsets == offsets and total <= 256 and len(sequence_pieces) <= 4
        )
        assert sequence.ids == b"".join(piece.ids for piece in sequence_pieces)
    assert not pieces_by_sequence


def test_packing_preserves_extra_columns_and_handles_null_lengths_and_empty_input(
    spark,
):
    pieces = with_conflicting_columns(spark.range(3)).drop("length")
    packed = pack_pieces(pieces.selectExpr("*", "nullif(id, 0) * 600 AS length"))
    assert row_multiset(packed, "id", "row", "sequence_id", "offset") == Counter(
        [(2, "extra", 0, 0), (1, "extra", 0, 1200), (0, "extra", 0, 1800)]
    )
    assert (
        pack_pieces(split_into_pieces(documents(spark, []), BYTES, 0, 256)).count() == 0
    )


def test_duplicate_rows_are_distributed_across_all_groups(spark):
    packed = pack_pieces(
        make_dataframe(spark, [(7, 1)] * 400, "doc_id long, length long"), group_size=50
    )
    assert {row.sequence_id % 8 for row in packed.collect()} == set(range(8))


def test_best_fit_selects_tightest_sequence_within_capacity_limits():
    def assign_sequences(lengths, **limits):
        return pack_best_fit(np.array(lengths), SequenceCapacity(tokens=10, **limits))[
            0
        ].tolist()

    assert assign_sequences([7, 5, 4, 1]) == [0, 1, 1, 1]
    assert assign_sequences([7, 5, 4, 1], documents=2) == [0, 1, 1, 0]
    assert assign_sequences([7, 5, 4, 1], weights=(0, 0, 1)) == [0, 1, 1, 0]
    assert assign_sequences([7, 5, 4, 1], attention_share=0.4) == [0, 1, 2, 1]
    with pytest.raises(ValueError, match="between 0 and 10"):
        assign_sequences([11])


def test_packing_job_is_within_one_percent_of_optimal_sequence_count(
    spark, medium_folder
):
    plan = jobs.packing_plan(spark, medium_folder)
    n_tokens, n_sequences = plan.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert n_sequences <= 1.01 * n_tokens / 2048
