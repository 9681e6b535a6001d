"""A toxicity classifier trained by weak supervision.

1. Mine lexicons from any available labels, which extends the labelling functions to new languages.
2. Apply the labelling functions to every document.
3. Fit a label model that estimates their accuracies and correlations from the vote pattern counts.
4. Train a linear classifier on the posterior labels, so it generalizes to words no labelling function covers.

Null and empty texts score 0, and long texts are never truncated. Duplicate rows and null ids are scored
normally, empty input returns no rows, and extra columns are ignored regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    struct,
    xxhash64,
    zeroifnull,
)

from tieout.llm.arrays import (
    SubstringHasher,
    to_bytes_and_offsets,
    to_list_array,
    find_run_starts,
    mix64,
)
from tieout.llm.label_model import LabelModel
from tieout.llm.logistic import CsrMatrix, fit_logistic, sigmoid
from tieout.llm.memory import release_memory
from tieout.llm.tasks import map_batches, map_texts, materialize, iter_text_chunks
from tieout.llm.voters import (
    LEXICONS,
    PATTERNS,
    STEM_LENGTHS,
    VoterEnsemble,
    TokenizedTexts,
)
from tieout.sources.storage import scratch_scope

THRESHOLD = 0.5
MAX_LABELLING_FUNCTIONS = 32

_WORD_HASH_BUCKETS = 1 << 18

# Clip feature values so that one heavily repeated word cannot dominate the score.
_MAX_FEATURE_VALUE = 2.0

# Word features are regularized more strongly than lexicon features.
_WORD_PENALTY, _LEXICON_PENALTY = 2.0, 0.05

# Thresholds for mined terms: precision on toxic texts, and log-likelihood ratio against the base rate.
_LEAST_PRECISION = 0.7
_LEAST_EVIDENCE = 9.0
_FIRM_EVIDENCE = 15.0
_MINED_TERMS, _FIRM_LEXICONS = 4000, 4
_MINED_LEXICONS = _FIRM_LEXICONS + 1

# MinHash signature length and shingle size. Texts are near-duplicates if most signature values match.
_MIN_HASHES, _SHINGLE_WORDS = 8, 4


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on hashed word features and lexicon features. ``label_model`` is kept for inspection."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` in [0, 1] based only on its text, or 0 if it has no words."""
        return self._scored(docs, "doc_id")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        row_without_text = struct("*").withField("text", lit("")).alias("row")
        clean = self._scored(
            docs.select(row_without_text, "text"), "row", "text"
        ).filter(col("score") < threshold)
        return clean.select(
            col("row").withField("text", col("text")).alias("row")
        ).select("row.*")

    def predict(self, texts: pa.StringArray) -> np.ndarray:
        features = _extract_features(texts, self.panel)
        return np.where(
            np.diff(features.offsets) > 0,
            sigmoid(features.times(self.weights) + self.bias),
            0.0,
        )

    def _scored(self, docs: DataFrame, *keep: str) -> DataFrame:
        model = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            docs, lambda texts: [model.value.predict(texts)], "score double", keep
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labels: int = 20_000,
    max_examples: int = 8_000,
    max_example_words: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model on a corpus and ``labels`` (``doc_id``, ``toxic`` 0 or 1), which may be sparse or empty.

    Null labels and ids are ignored. Conflicting labels are resolved by majority vote, with ties counted as toxic.
    At most ``max_labels`` are used, sampled by hash. The label model is fitted on all documents. The classifier is
    fitted on the driver, using at most ``max_examples`` distinct texts and ``max_example_words`` total words, with
    both limits split evenly between the classes. Without any training signal, no text is classified as toxic.
    """
    if 2 * (len(lexicons) + _MINED_LEXICONS) + len(patterns) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"these lexicons and patterns make more than {MAX_LABELLING_FUNCTIONS} voters"
        )
    with scratch_scope(docs.sparkSession):
        labels_by_doc = (
            labels.select("doc_id", col("toxic").cast("int")).dropna().groupBy("doc_id")
        )
        doc_labels = (
            labels_by_doc.agg(F.round(avg("toxic")).alias("label"))
            .orderBy(xxhash64("doc_id"))
            .limit(max_labels)
        )
        corpus = docs.select("doc_id", "text").join(
            broadcast(materialize(doc_labels, "labels")), "doc_id", "left"
        )
        corpus = corpus.withColumn("key", xxhash64("text"))

        # Deduplicate by doc_id so that each label contributes only one text.
        row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("key"))
        labelled = (
            corpus.filter("label IS NOT NULL")
            .withColumn("place", row_number)
            .filter("place = 1")
        )
        ensemble = VoterEnsemble({**lexicons, **mine_lexicons(labelled)}, patterns)
        votes_df = materialize(_apply_labelling_functions(corpus, ensemble), "votes")
        label_model, posteriors = _fit_label_model(votes_df, ensemble)
        features, targets = _sample_training_examples(
            corpus, posteriors, ensemble, max_examples // 2, max_example_words // 2
        )
    penalties = np.repeat(
        [_WORD_PENALTY, _LEXICON_PENALTY],
        [_WORD_HASH_BUCKETS, len(ensemble.lexicons) + len(lexicons)],
    )
    # Free the collected batches before fitting, and the training examples afterwards.
    release_memory(docs.sparkSession)
    model = ToxicityModel(
        ensemble, label_model, *fit_logistic(features, targets, penalties)
    )
    del features, targets
    release_memory(docs.sparkSession)
    return model


def mine_lexicons(labelled: DataFrame) -> dict[str, list[str]]:
    """Mine lexicons of toxic words and stems from a size-bounded DataFrame of ``key``, ``label`` and ``text``."""
    labelled = materialize(labelled, "labelled")
    deduplicated = _deduplicate_labelled_texts(labelled)
    base_rate = (sum(deduplicated["label"].to_pylist()) + 0.5) / (len(deduplicated) + 1)
    texts = labelled.join(
        broadcast(labelled.sparkSession.createDataFrame(deduplicated)), ["key", "label"]
    )
    texts = texts.repartition(
        labelled.sparkSession.sparkContext.defaultParallelism, "key"
    ).dropDuplicates(["key"])

    sums = [F.sum(name).alias(name) for name in ("toxic", "used")]
    words = (
        map_batches(texts, _count_words, "word string, toxic long, used long")
        .groupBy("word")
        .agg(*sums)
    )
    stems = (
        expr(f"IF(length(word) >= {length}, left(word, {length}) || '*', NULL)")
        for length in STEM_LENGTHS
    )
    terms = words.withColumn("term", explode(array("word", *stems))).dropna()
    counts = terms.groupBy("term").agg(*sums)
    n_toxic, n_total = col("toxic"), col("used")
    llr = n_toxic * log(n_toxic / n_total / base_rate) + zeroifnull(
        (n_total - n_toxic) * log((n_total - n_toxic) / n_total / (1 - base_rate))
    )
    candidates = counts.filter(
        (n_toxic >= _LEAST_PRECISION * n_total) & (llr >= _LEAST_EVIDENCE)
    )
    top_terms = (
        candidates.select("term", llr.alias("evidence"))
        .orderBy(desc("evidence"), "term")
        .take(_MINED_TERMS)
    )
    confident_terms = [row.term for row in top_terms if row.evidence >= _FIRM_EVIDENCE]
    lexicons = {
        f"mined_{i}": confident_terms[i::_FIRM_LEXICONS] for i in range(_FIRM_LEXICONS)
    }
    return lexicons | {
        "mined_tentative": [row.term for row in top_terms[len(confident_terms) :]]
    }


def _deduplicate_labelled_texts(labelled: DataFrame) -> pa.Table:
    """Return one ``key`` and ``label`` per near-duplicate group, so copies do not make all their words look toxic."""
    signatures = map_texts(
        labelled, _compute_minhashes, "hashes array<long>", ("key", "label")
    ).toArrow()
    signatures = signatures.sort_by([("key", "ascending"), ("label", "descending")])
    hashes = (
        signatures["hashes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _MIN_HASHES)
    )
    first_indices = np.concatenate(
        [np.unique(column, return_index=True)[1] for column in hashes.T]
    )
    return signatures.select(["key", "label"]).take(
        np.flatnonzero(np.bincount(first_indices) > _MIN_HASHES // 2)
    )


def _compute_minhashes(texts: pa.StringArray) -> list[pa.ListArray]:
    tokens = TokenizedTexts.of(texts)
    shingles = word_hashes = mix64(_hash_words(tokens))[tokens.codes]
    same_text = tokens.owners == np.append(tokens.owners[1:], -1)
    for _ in range(_SHINGLE_WORDS - 1):
        shingles = word_hashes + mix64(np.roll(shingles, -1)) * same_text
    starts = find_run_starts(tokens.owners)
    hashes = np.zeros((len(texts), _MIN_HASHES), np.uint64)
    for i in range(_MIN_HASHES):
        shingles = mix64(shingles)
        hashes[tokens.owners[starts], i] = np.minimum.reduceat(shingles, starts)
    return [
        to_list_array(
            hashes.view(np.int64).ravel(), _MIN_HASHES * np.arange(len(texts) + 1)
        )
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield each chunk's words with their document frequencies in toxic texts and in all texts."""
    for chunk, texts in iter_text_chunks(batches):
        tokens = TokenizedTexts.of(texts)
        text_indices, codes, _ = tokens.tally(np.arange(len(tokens.distinct)))
        toxic_codes = codes[chunk.column("label").to_numpy()[text_indices] > 0]
        yield [
            tokens.distinct,
            *(
                np.bincount(ids, minlength=len(tokens.distinct))
                for ids in (toxic_codes, codes)
            ),
        ]


def _apply_labelling_functions(corpus: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
    def compute_votes(texts: pa.StringArray) -> list[np.ndarray]:
        tokens = TokenizedTexts.of(texts)
        return [ensemble.vote(tokens), np.bincount(tokens.owners, minlength=len(texts))]

    return map_texts(
        corpus, compute_votes, "votes long, n_words long", ("key", "label")
    )


def _fit_label_model(
    votes_df: DataFrame, ensemble: VoterEnsemble
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and each document's ``target``: its label if present, otherwise the posterior.

    The number of vote patterns is bounded by ensemble size, not corpus size, and few of the possible ones occur.
    """
    patterns = votes_df.groupBy("votes", "label").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes, labels, counts = (column.to_numpy() for column in patterns.columns)
    model = LabelModel.fit(ensemble.unpack(votes), counts, labels)
    unique_votes = np.unique(votes)
    posteriors = pa.table(
        {
            "votes": unique_votes,
            "posterior": model.posterior(ensemble.unpack(unique_votes)),
        }
    )
    scored_df = votes_df.join(
        broadcast(votes_df.sparkSession.createDataFrame(posteriors)), "votes"
    )
    return model, scored_df.selectExpr(
        "key", "n_words", "coalesce(label, posterior) AS target"
    )


def _sample_training_examples(
    corpus: DataFrame,
    posteriors: DataFrame,
    ensemble: VoterEnsemble,
    texts_per_class: int,
    words_per_class: int,
) -> tuple[CsrMatrix, np.ndarray]:
    candidates = posteriors.filter(col("n_words") <= words_per_class).groupBy(
        "key", "n_words"
    )
    candidates = candidates.agg(avg("target").alias("target"))
    samples = []
    for class_filter in ("target >= 0.5", "target < 0.5"):
        sample = (
            candidates.filter(class_filter)
            .orderBy("key")
            .limit(texts_per_class)
            .toArrow()
        )
        samples.append(
            sample.filter(np.cumsum(sample["n_words"].to_numpy()) <= words_per_class)
        )
    texts = corpus.join(
        broadcast(corpus.sparkSession.createDataFrame(pa.concat_tables(samples))), "key"
    )

    def featurize(chunk: pa.StringArray) -> list[pa.ListArray]:
        features = _extract_features(chunk, ensemble)
        return [
            to_list_array(values, features.offsets)
            for values in (features.slots, features.values)
        ]

    schema = "slots array<int>, values array<float>"
    rows = (
        map_texts(texts.dropDuplicates(["key"]), featurize, schema, ("key", "target"))
        .toArrow()
        .sort_by("key")
    )
    indices, values = (rows[name].combine_chunks() for name in ("slots", "values"))
    return CsrMatrix.of_lists(indices, values), rows["target"].to_numpy()


def _extract_features(texts: pa.StringArray, ensemble: VoterEnsemble) -> CsrMatrix:
    tokens = TokenizedTexts.of(texts)
    text_indices, feature_ids, counts = tokens.tally(
        (mix64(_hash_words(tokens)) % np.uint64(_WORD_HASH_BUCKETS)).view(np.int64)
    )
    rates = counts * tokens.rate_per_hit[text_indices]
    # Supplied lexicons contribute hit counts as well as rates, so a long text cannot dilute an abusive passage.
    # Mined lexicons use rates only: their terms are noisier, and hits would accumulate in any long enough text.
    hits = ensemble.hits(tokens)
    lexicon_features = np.hstack(
        [hits * tokens.rate_per_hit[:, None], np.log2(1 + hits[:, :-_MINED_LEXICONS])]
    )
    rows, columns = np.nonzero(lexicon_features)
    positions = np.searchsorted(text_indices, rows)
    feature_ids = np.insert(feature_ids, positions, _WORD_HASH_BUCKETS + columns)
    values = np.minimum(
        np.insert(rates, positions, lexicon_features[rows, columns]), _MAX_FEATURE_VALUE
    ).astype(np.float32)
    return CsrMatrix(
        np.searchsorted(
            np.insert(text_indices, positions, rows), np.arange(len(texts) + 1)
        ),
        feature_ids,
        values,
    )


def _hash_words(tokens: TokenizedTexts) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(tokens.distinct)
    return SubstringHasher(data).between(offsets[:-1], offsets[1:])
