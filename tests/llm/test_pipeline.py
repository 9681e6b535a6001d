import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_DOCS, WORD_TOKENIZER, corpus, generate_text
from tests.llm.losses import losing_shuffles
from tests.support import create_arrow_table

PASSAGE = generate_text(20, 100)

# One synthetic case per stage: toxic text, an exact duplicate, a near-duplicate and a repeated passage.
SYNTHETIC_DOCS = [
    *(
        (
            100 + n,
            generate_text(100 + n, 60) + (" stupid idiot loser" if n % 5 == 0 else ""),
        )
        for n in range(100)
    ),
    (200, generate_text(101, 60).replace(" ", "  ")),
    (201, generate_text(21, 2000)),
    (202, generate_text(21, 2000) + " more"),
    (203, f"{generate_text(22, 200)}<{PASSAGE}>"),
    (204, f"({PASSAGE}){generate_text(23, 200)}"),
]


def run_pipeline_on_docs(spark, data_dir, docs):
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    )
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
        for doc_id, text in docs
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "documents.parquet")
    labels = [
        {"doc_id": doc_id, "toxic": int("idiot" in text)} for doc_id, text in docs[:30]
    ]
    pq.write_table(
        create_arrow_table(labels, "doc_id bigint, toxic int"),
        data_dir / "labels.parquet",
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_outputs = [
        pq.read_table(data_dir / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        table.schema.types == schema.types and table.schema.names == schema.names
        for table in stage_outputs[:-1]
    )
    return stage_outputs


def assert_removes_only_injected_cases(spark, data_dir):
    docs = SYNTHETIC_DOCS + EDGE_CASE_DOCS
    stage_outputs = run_pipeline_on_docs(spark, data_dir, docs)
    ids = [
        Counter(doc_id for doc_id, _ in docs),
        *(Counter(table["doc_id"].to_pylist()) for table in stage_outputs),
    ]
    assert ids[0] - ids[1] == Counter(range(100, 200, 5))
    assert ids[1] - ids[2] == Counter([2, 7, 7, None, 200])
    assert ids[2] - ids[3] == Counter([3, 202])
    assert ids[3] == ids[4] and ids[4].keys() == ids[5].keys()

    original_texts = {
        row["doc_id"]: row["text"] for row in stage_outputs[2].to_pylist()
    }
    changed_rows = [
        row
        for row in stage_outputs[3].to_pylist()
        if row["text"] != original_texts[row["doc_id"]]
    ]
    expected = {
        9: "",
        203: f"{generate_text(22, 200)}<>",
        204: f"(){generate_text(23, 200)}",
    }
    assert {row["doc_id"]: row["text"] for row in changed_rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in changed_rows)

    sequence_lengths = Counter()
    for piece in stage_outputs[4].sort_by("offset").to_pylist():
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    texts = stage_outputs[3]["text"].fill_null("").to_pylist()
    encodings = Tokenizer.from_file(WORD_TOKENIZER).encode_batch_fast(
        texts, add_special_tokens=False
    )
    assert max(sequence_lengths.values()) <= 4096 and sequence_lengths.total() == sum(
        len(encoding.ids) + 1 for encoding in encodings
    )


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    assert_removes_only_injected_cases(spark, tmp_path)


def test_pipeline_recovers_from_shuffle_output_loss(spark, tmp_path):
    # Use more tasks than cores, so some read the original shuffle output and others read the recomputed output.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3 * os.cpu_count())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    with losing_shuffles(session) as retried_stage_ids:
        assert_removes_only_injected_cases(session, tmp_path)
    assert retried_stage_ids


def test_removes_repeated_passage_over_50_words_below_byte_threshold(spark, tmp_path):
    # Synthetic data: two texts share 51 words, and two share 50.
    long_passage = generate_text(30, 51)
    short_passage = generate_text(31, 50)
    assert len(long_passage.encode()) < 400
    docs = [
        (1, f"A {long_passage} B"),
        (2, f"C {long_passage} D"),
        (3, f"E {short_passage} F"),
        (4, f"G {short_passage} H"),
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, corpus(spark, docs), str(tmp_path)
    )
    assert sorted(map(tuple, deduped_df.select("doc_id", "text").collect())) == [
        (1, "A  B"),
        (2, "C  D"),
        *docs[2:],
    ]


def test_empty_input(spark, tmp_path):
    assert [len(table) for table in run_pipeline_on_docs(spark, tmp_path, [])] == [
        0
    ] * 5
