"""Test that the operators release unused memory in the driver processes and Python workers."""

import os
import re
from pathlib import Path
from threading import get_ident

import pytest
from pyspark import SparkContext

from tests.llm.corpora import WORD_TOKENIZER, corpus, generate_text
from tests.support import recorded_plans
from tieout.llm.memory import release_memory
from tieout.llm.packing import tokenize_and_split
from tieout.llm.simhash import drop_near_duplicates
from tieout.llm.tasks import map_batches, materialize
from tieout.llm.toxicity import fit_toxicity_model
from tieout.llm.words import library_encoder, broadcast_tokenizer


def get_rss_mb(pid):
    """Return anonymous RSS in MB, excluding the JVM heap, which is mapped at low addresses and grows as other jobs run."""
    mappings = re.findall(
        r"^(\w+)-.*?^Anonymous: +(\d+)",
        Path(f"/proc/{pid}/smaps").read_text(),
        re.M | re.S,
    )
    return (
        sum(int(size_kb) for address, size_kb in mappings if int(address, 16) >> 36)
        / 1024
    )


def measure_released_mb(spark):
    rss_before = get_rss_mb(os.getpid())
    release_memory(spark)
    return rss_before - get_rss_mb(os.getpid())


def test_tokenizer_validation_releases_memory(spark, tmp_path):
    # Each tokenizer definition is validated only once, so make this one unique to this test.
    path = tmp_path / "tokenizer.json"
    path.write_bytes(Path(WORD_TOKENIZER).read_bytes() + b"\n")
    release_memory(spark)
    broadcast_tokenizer(spark, str(path))
    assert measure_released_mb(spark) < 12


def test_toxicity_model_training_releases_memory(spark):
    # Overlapping synthetic texts, each with many distinct words.
    words = generate_text(40, 4000).split()
    docs = corpus(
        spark, [(start, " ".join(words[start : start + 1000])) for start in range(1500)]
    )
    release_memory(spark)
    fit_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert measure_released_mb(spark) < 12


def test_materialize_returns_freed_jvm_native_memory_to_os(spark):
    materialize(spark.range(1), "first")
    # Each compressor allocates native memory. Leaving a few open prevents the allocator from trimming automatically.
    deflater = spark._jvm.java.util.zip.Deflater
    compressors = [deflater() for _ in range(3000)]
    for i, compressor in enumerate(compressors):
        if i % 20:
            compressor.end()
    pid = spark._jvm.java.lang.ProcessHandle.current().pid()
    rss_before = get_rss_mb(pid)
    materialize(spark.range(1), "second")
    released_mb = rss_before - get_rss_mb(pid)
    for compressor in compressors[::20]:
        compressor.end()
    assert released_mb > 60


@pytest.fixture
def new_workers(spark, monkeypatch, request):
    """Give this thread's tasks a dedicated Python worker pool. Spark keeps one pool per environment."""
    default_env = spark.sparkContext.environment
    env_by_thread = {get_ident(): {**default_env, "WORKERS_OF": request.node.name}}
    monkeypatch.setattr(
        SparkContext,
        "environment",
        property(lambda _: env_by_thread.get(get_ident(), default_env)),
        raising=False,
    )


def test_worker_releases_tokenizer_on_unrelated_task(spark, new_workers):
    def create_worker_pid_df():
        return map_batches(
            spark.range(1, numPartitions=1),
            lambda batches: ([[os.getpid()]] for _ in batches),
            "pid long",
        )

    [(worker_pid,)] = create_worker_pid_df().collect()
    rss_before = get_rss_mb(worker_pid)
    tokenize_and_split(
        corpus(spark, [(1, generate_text(41, 200_000))], partitions=1),
        WORD_TOKENIZER,
        1,
    ).collect()
    assert create_worker_pid_df().collect() == [(worker_pid,)]
    assert get_rss_mb(worker_pid) - rss_before < 30


def test_worker_reuses_tokenizer_across_consecutive_tasks(spark, new_workers):
    tokenizer_broadcast = broadcast_tokenizer(spark, WORD_TOKENIZER)

    def count_tasks(batches):
        encoder = library_encoder(tokenizer_broadcast.value)
        encoder.tasks = getattr(encoder, "tasks", 0) + 1
        return ([[encoder.tasks]] for _ in batches)

    for expected_count in (1, 2, 3):
        assert map_batches(
            spark.range(1, numPartitions=1), count_tasks, "tasks long"
        ).collect() == [(expected_count,)]


def count_workers_per_task(plan):
    """Yield the number of Python operators between each plan node and the nearest Exchange above it."""
    counts_by_indent = {-3: 0}
    for indent, name in re.findall(r"^([ :+-]*)(?:\*\(\d+\) )?(\w+)", plan, re.M):
        counts_by_indent[len(indent)] = (
            0
            if "Exchange" in name
            else counts_by_indent[len(indent) - 3] + ("Arrow" in name)
        )
        yield counts_by_indent[len(indent)]


def test_near_deduplication_uses_one_worker_per_task(spark):
    session = spark.newSession()
    docs = corpus(
        session, [(1, generate_text(21, 2000)), (2, generate_text(21, 2000) + " more")]
    )
    with recorded_plans(session) as plans:
        assert drop_near_duplicates(docs).count() == 1
    assert max(count for plan in plans for count in count_workers_per_task(plan)) == 1
