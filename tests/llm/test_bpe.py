import hashlib
import json
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.corpora import (
    BYTE_TOKENIZER,
    EDGE_CASE_DOCS,
    WORD_TOKENIZER,
    corpus,
    generate_text,
    read_table_rows,
)
from tests.support import to_multiset
from tieout.llm import bpe, jobs, words

REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_file(path) for path in (BYTE_TOKENIZER, WORD_TOKENIZER)
}
FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000aAsté1.'\u0301Σ",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.characters(codec="utf-8")).map("".join)


@settings(deadline=None)
@given(st.randoms(use_true_random=True))
def test_automaton_accepts_only_canonical_tokenization_for_random_merges(rng):
    tokens, merges = ["a", "b"], []
    for _ in range(12):
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    automaton = bpe.TokenAutomaton(vocabulary, merges)
    reference_bpe = BPE(vocabulary, merges)
    for segmentation in product(tokens, repeat=3):
        expected = reference_bpe.tokenize("".join(segmentation))
        assert automaton.encode("".join(segmentation)) == [
            token.id for token in expected
        ]
        assert automaton.accepts(segmentation) == (
            list(segmentation) == [token.value for token in expected]
        )


@pytest.mark.parametrize("path", REFERENCE_TOKENIZERS, ids=lambda path: Path(path).stem)
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(path, texts):
    encoder = words.CachedWordEncoder(
        lambda uncached: [
            REFERENCE_TOKENIZERS[path].encode(word).ids for word in uncached
        ]
    )
    encoded = encoder.encode_texts(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        REFERENCE_TOKENIZERS[path].encode(text).ids for text in texts
    ]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(words, "_CACHE_BYTES", 500)
    encoder = words.CachedWordEncoder(
        lambda uncached: [list(word.encode()) for word in uncached]
    )
    for text in (generate_text(seed % 3, 100) for seed in range(7)):
        assert encoder.encode_texts(pa.array([text])).to_pylist() == [
            list(text.encode())
        ]


def test_edge_case_docs_match_reference_and_round_trip(spark):
    rows = (
        bpe.decode(
            bpe.encode(corpus(spark, EDGE_CASE_DOCS), BYTE_TOKENIZER), BYTE_TOKENIZER
        )
        .toArrow()
        .to_pylist()
    )
    expected = [
        (
            doc_id,
            tuple(REFERENCE_TOKENIZERS[BYTE_TOKENIZER].encode(text or "").ids),
            text or "",
        )
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert Counter(
        (row["doc_id"], tuple(row["token_ids"]), row["text"]) for row in rows
    ) == Counter(expected)


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(spark):
    sequences = [[127], [158, 222, 64], [172, 253, 247], [64, 99_999, 50_256], []]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [None, -1]]], "token_ids array<int>"
    )
    expected = [
        REFERENCE_TOKENIZERS[BYTE_TOKENIZER].decode(ids, skip_special_tokens=False)
        for ids in sequences
    ]
    assert [row.text for row in bpe.decode(tokens_df, BYTE_TOKENIZER).collect()] == [
        *expected,
        "",
        "",
    ]


def test_sample_document_digests_match_reference(spark, data):
    def compute_digests(text):
        ids = REFERENCE_TOKENIZERS[BYTE_TOKENIZER].encode(text).ids
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    expected = Counter(
        (doc_id, *compute_digests(text))
        for doc_id, text in read_table_rows(
            data["small"], "documents", "doc_id", "text"
        )
    )
    assert to_multiset(jobs.bpe_round_trip(spark, data["small"])) == expected


def test_empty_input(spark):
    assert not bpe.decode(
        bpe.encode(corpus(spark, []), BYTE_TOKENIZER), BYTE_TOKENIZER
    ).collect()


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.encode(corpus(spark, []), WORD_TOKENIZER)
    definition = json.loads(Path(BYTE_TOKENIZER).read_text()) | {
        "normalizer": {"type": "Prepend", "prepend": "_"}
    }
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="new pre-token"):
        words.broadcast_tokenizer(spark, str(tmp_path / "prefixed.json"))
