import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.brute_force import best_fit_decreasing
from tests.llm.corpora import EDGE_CASE_DOCS, WORD_TOKENIZER, corpus, read_table_rows
from tests.support import to_multiset
from tieout.llm import jobs
from tieout.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces

REFERENCE_TOKENIZER = Tokenizer.from_file(WORD_TOKENIZER)


def expected_pieces(docs, capacity):
    for doc_id, text in docs:
        ids = [*REFERENCE_TOKENIZER.encode(text or "").ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def validate_and_group_sequences(rows, capacity):
    """Return piece lengths per sequence, asserting that pieces are contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id].append(row.length)
    return sorted(sequences.values())


def pack_and_validate(spark, lengths, capacity):
    pieces_df = spark.createDataFrame(
        [(n, 0, 0, 0) for n in lengths], "length long, id int, size int, offset int"
    )
    return validate_and_group_sequences(
        pack_pieces(pieces_df, capacity).collect(), capacity
    )


def test_splits_edge_case_docs_into_pieces(spark):
    assert to_multiset(
        tokenize_and_split(corpus(spark, EDGE_CASE_DOCS), WORD_TOKENIZER, 1, 64)
    ) == Counter(expected_pieces(EDGE_CASE_DOCS, 64))


def test_sample_document_packing_is_close_to_sequential_best_fit(spark, data):
    rows = jobs.packed_documents(spark, data["medium"]).collect()
    pieces = expected_pieces(
        read_table_rows(data["medium"], "documents", "doc_id", "text"), 4096
    )
    assert Counter(row[:5] for row in rows) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert (
        len(validate_and_group_sequences(rows, 4096))
        <= best_fit_decreasing((row.length for row in rows), 4096) + 1
    )


def test_assigns_each_piece_to_best_fit_sequence(spark):
    assert pack_and_validate(spark, [1, 2, 3, 4, 6, 7, 8, 9, 10], 10) == [
        [6, 4],
        [7, 3],
        [8, 2],
        [9, 1],
        [10],
    ]


def test_packs_skewed_lengths_across_multiple_tasks(scattered_spark):
    lengths = [1] * 900 + [35] * 900 + random.Random(0).choices(range(1, 101), k=900)
    sequences = pack_and_validate(scattered_spark, lengths, 100)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert len(sequences) <= 1.02 * best_fit_decreasing(lengths, 100)


def test_sequences_are_assembled_in_order(spark):
    packed_df = spark.createDataFrame(
        [(0, 1, 5, b"2222"), (0, 0, None, b"1111")],
        "sequence_id long, offset long, doc_id long, ids binary",
    )
    assert [tuple(row) for row in assemble_sequences(packed_df).collect()] == [
        (0, b"11112222", [None, 5], [0, 1])
    ]


def test_empty_input(spark):
    assert not jobs.packing_manifest(corpus(spark, [])).collect()


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_and_validate(spark, [3, 11], 10)
