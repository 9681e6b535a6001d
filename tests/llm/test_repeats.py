import hashlib
import random
from collections import Counter

import pytest

from tests.llm.brute_force import (
    remove_spans,
    repeated_spans,
    repeated_spans_with_words,
    repeated_word_spans,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    corpus,
    generate_text,
    read_table_rows,
    build_corpus_rows,
)
from tests.support import to_multiset
from tieout.llm import jobs
from tieout.llm.repeats import find_repeats, remove_repeats


def assert_matches_brute_force(spark, docs, min_length):
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in find_repeats(corpus(spark, docs), min_length).collect()
    )
    assert actual == Counter(
        (
            doc_id,
            len((text or "").encode()),
            tuple(spans),
            b"".join(remove_spans(text, spans)),
        )
        for (doc_id, text), spans in zip(
            docs, repeated_spans([text for _, text in docs], min_length)
        )
    )


def generate_docs_with_repeats(length):
    """Generate documents with near-threshold excerpts, overlapping excerpts, a frequent passage, and self-overlaps."""
    rng = random.Random(length)
    source = generate_text(4, 40 * length)
    texts = [source, "xy" * length, "z" * length, "q" * (length + 1)]
    texts += [source[: length // 2], source[length // 2 : length]]
    for i in range(400):
        start = (
            rng.randrange(len(source) - 3 * length)
            if i % 3
            else 5 * length + rng.randrange(length // 4)
        )
        excerpt = source[
            start : start + length + rng.choice([-1, 0, 1, 2, length // 7, length])
        ]
        texts.append(
            generate_text(1000 + i, i % 5, "ÄÖÜ")
            + excerpt
            + generate_text(2000 + i, i % 7, "RSTUVW")
        )
    return list(enumerate(texts))


@pytest.mark.parametrize("length", [5, 50, 400])
def test_injected_repeats_match_brute_force(scattered_spark, length):
    assert_matches_brute_force(
        scattered_spark, generate_docs_with_repeats(length), length
    )


@pytest.mark.parametrize("count", [4, 51])
def test_removes_repeats_meeting_word_threshold_regardless_of_byte_length(
    scattered_spark, count
):
    # Synthetic data: near-threshold excerpts with varying whitespace, a frequent passage, and self-overlaps.
    rng = random.Random(count)
    source = generate_text(6, 130_000, "abcdeé").split()
    texts = [
        " ".join(source),
        "x y " * count,
        "z " * count,
        "q " * (count + 1),
        " ".join(source[119_960:120_040]),
    ]
    texts += [" ".join(source[: count // 2]), " ".join(source[count // 2 : count])]
    for i in range(400):
        start = (
            rng.randrange(len(source) - 3 * count)
            if i % 3
            else 5 * count + rng.randrange(count // 4)
        )
        excerpt = source[
            start : start + count + rng.choice([-1, 0, 1, 2, count // 7, count])
        ]
        padding = generate_text(1000 + i, i % 5, "ÄÖÜ"), generate_text(
            2000 + i, i % 7, "RSTUVW"
        )
        texts.append(
            rng.choice([" ", " ", "\n", " \t"])
            .join([padding[0], *excerpt, padding[1]])
            .strip()
        )
    texts += [text for _, text in EDGE_CASE_DOCS[:-1]]
    actual = find_repeats(
        corpus(scattered_spark, list(enumerate(texts))), 400, min_words=count
    ).collect()
    assert sorted(
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ) == [
        (doc_id, spans, b"".join(remove_spans(texts[doc_id], spans)))
        for doc_id, spans in enumerate(repeated_spans_with_words(texts, 400, count))
    ]


def test_edge_case_docs_match_brute_force(spark):
    assert_matches_brute_force(
        spark, [*EDGE_CASE_DOCS, (10, LONG_TEXT[119_700:360_300])], 400
    )


def test_sample_document_digests_match_brute_force(spark, data):
    docs = read_table_rows(data["medium"], "documents", "doc_id", "text")
    expected = Counter()
    texts = [text for _, text in docs]
    for (doc_id, text), spans, word_spans in zip(
        docs, repeated_spans(texts, 400), repeated_word_spans(texts, 51)
    ):
        deduped = b"".join(remove_spans(text, spans))
        n_bytes = len(text.encode())
        n_passage_bytes = sum(end - start for start, end in word_spans)
        expected[
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            n_passage_bytes,
        ] += 1
    assert to_multiset(jobs.repeated_passages(spark, data["medium"])) == expected


def test_passage_over_50_words_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    # Synthetic data: pairs of texts that share 51 short words, 50 short words, a few long words, and many words.
    passages = [
        generate_text(30, 51),
        generate_text(31, 50),
        " ".join(letter * 100 for letter in "vwxyz"),
        generate_text(32, 100),
    ]
    sizes = [len(passage) for passage in passages]
    assert max(sizes[:2]) + 2 < 400 <= min(sizes[2:])
    texts = [
        f"{marker} {passage} {marker}"
        for passage, pair in zip(passages, ["AB", "CD", "EF", "GH"])
        for marker in pair
    ]
    docs = corpus(spark, list(enumerate([*texts, None, ""])))
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_passage_bytes"
    )
    expected_by_pair = [
        (0, sizes[0]),
        (0, 0),
        (sizes[2] + 2, 0),
        (sizes[3] + 2, sizes[3]),
        (0, 0),
    ]
    assert to_multiset(result_df) == Counter(
        (doc_id, *expected_by_pair[doc_id // 2]) for doc_id in range(10)
    )


def test_removal_preserves_other_columns_and_valid_utf8(spark):
    # The multi-byte characters on each side share the byte adjacent to the passage, so the repeat starts and ends mid-character.
    passage = generate_text(5, 30)
    docs = [
        (1, f"aé{passage}èb"),
        (2, f"cĩ{passage}êd"),
        (3, None),
        (4, ""),
        (None, "untouched"),
    ]
    assert to_multiset(remove_repeats(corpus(spark, docs), 60)) == Counter(
        build_corpus_rows([(1, "ab"), (2, "cd"), *docs[2:]])
    )


def test_empty_input(spark):
    assert not find_repeats(corpus(spark, [])).collect()
