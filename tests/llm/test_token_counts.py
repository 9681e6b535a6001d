from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    BYTE_TOKENIZER,
    LONG_TEXT,
    EDGE_CASE_DOCS,
    WORD_TOKENIZER,
    corpus,
)
from tests.support import to_multiset
from tieout.llm.token_counts import (
    Revision,
    TokenTree,
    apply_edits,
    attach_edits,
    count_tokens,
    measure_leaves,
)
from tieout.llm.words import library_encoder

TOKENIZER_DEFINITIONS = {
    path: Path(path).read_text() for path in (BYTE_TOKENIZER, WORD_TOKENIZER)
}
REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_str(definition)
    for path, definition in TOKENIZER_DEFINITIONS.items()
}
FRAGMENTS = [
    " a",
    " the",
    " ",
    "\n",
    "'",
    "s",
    "é",
    "12",
    ".",
    "\u00a0",
    "<|endof",
    "text|>",
]
EDIT_SCHEMA = "doc_id long, start long, length long, replacement string"


def apply_revision(text, tree, edits, path=BYTE_TOKENIZER):
    encoder = library_encoder(TOKENIZER_DEFINITIONS[path])
    tree = (
        tree
        or TokenTree.of_leaves(
            next(measure_leaves(pa.array([text]), encoder))
        ).to_bytes()
    )
    revision = Revision(
        text,
        tree,
        [dict(zip(("start", "length", "replacement"), edit)) for edit in edits],
    )
    return revision.finish(
        measure_leaves(pa.array(revision.region_texts, pa.string()), encoder)
    )


@pytest.mark.parametrize("path", REFERENCE_TOKENIZERS, ids=lambda path: Path(path).stem)
@settings(deadline=None)
@given(st.randoms(use_true_random=True))
def test_incremental_counts_match_reference_tokenizer_across_revisions(path, rng):
    def random_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    text, tree = random_text(rng.choice([0, 600])), None
    for _ in range(8):
        starts = sorted(
            rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randint(0, 5)))
        )
        edits = [
            (
                start,
                min(limit - start, rng.choice([0, 1, 3, 500])),
                random_text(rng.choice([0, 1, 3, 3, 300])),
            )
            for start, limit in zip(starts, [*starts[1:], len(text)])
        ]
        expected = text
        for start, length, replacement in reversed(edits):
            expected = expected[:start] + replacement + expected[start + length :]
        text, n_tokens, tree, _, _ = apply_revision(text, tree, edits, path)
        assert (text, n_tokens) == (
            expected,
            len(REFERENCE_TOKENIZERS[path].encode(expected)),
        )


def test_invalid_and_overlapping_edits_are_clipped_or_ignored():
    edits = [
        (None, 1, "?"),
        (-2, 3, "<"),
        (2, 3, "x"),
        (2, 3, "x"),
        (3, 3, "y"),
        (7, None, None),
        (99, 5, ">"),
    ]
    assert apply_revision("0123456789", None, edits)[0] == "<1xy6789>"


def test_counts_edge_case_docs_and_reencodes_only_edited_regions(spark):
    edits_df = spark.createDataFrame(
        [(1, 0, 0, "new"), (7, 0, 2, "new"), (None, 0, 9, ""), (2**62, 0, 2, "new")],
        EDIT_SCHEMA,
    )
    edited_df = apply_edits(
        attach_edits(
            count_tokens(corpus(spark, EDGE_CASE_DOCS), BYTE_TOKENIZER), edits_df
        ),
        BYTE_TOKENIZER,
    )
    rows = to_multiset(
        edited_df.selectExpr(
            "doc_id", "text", "n_tokens - token_change", "n_tokens", "chars_encoded"
        )
    )

    def build_expected_row(doc_id, text):
        edited_text = f"new{text[2:]}" if doc_id in (1, 7, 2**62) else text
        return (
            doc_id,
            edited_text,
            *map(
                len,
                REFERENCE_TOKENIZERS[BYTE_TOKENIZER].encode_batch_fast(
                    [text, edited_text]
                ),
            ),
        )

    assert Counter(row[:4] for row in rows.elements()) == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS
    )
    assert 0 < max(row[4] for row in rows) < 300 < len(LONG_TEXT)


def test_empty_input_returns_no_rows(spark):
    counted_df = attach_edits(
        count_tokens(corpus(spark, []), BYTE_TOKENIZER),
        spark.createDataFrame([], EDIT_SCHEMA),
    )
    assert not apply_edits(counted_df, BYTE_TOKENIZER).collect()
