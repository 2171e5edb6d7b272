"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) weakens regularisation for n-grams whose counts already
separate the classes and strengthens it for the rest. N-grams stay within a word and its
boundaries, so inflected and misspelt forms share features in any language.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, exp, log, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm import row_functions
from reelrank.llm.columns import sample_by_hash, text_bytes
from reelrank.runtime import cached, checkpoint, get_core_count

MIN_NGRAM, MAX_NGRAM = 3, 7
HASH_BITS = 23
# Minimum G statistic for an n-gram to be selected as a feature (p = 0.001).
MIN_CHI_SQUARED = 10.83
# Features are normalised by the square root of the text length, in units of this many characters.
LENGTH_UNIT = 1000

_HASH_BASE = np.uint32(0x9E3779B1)
# Leading hash bits that index the prefilter, which rejects most n-grams and fits in the CPU cache.
_PREFILTER_BITS = 18
_IS_WORD_CODE = np.array([chr(code).isalnum() for code in range(128)] + [True])


class ToxicityModel(NamedTuple):
    """A fitted model: sorted hashes of the selected n-grams, their weights and the intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Score the full text's toxicity from 0 to 1. Null and empty texts use the intercept."""

        def build_scorer() -> Callable[[bytes | None], float]:
            extract_features = _build_feature_extractor(self.ngrams, self.weights)
            return lambda text: float(extract_features(text)[1].sum())

        column = col(text) if isinstance(text, str) else text
        margin = (
            row_functions.map_rows(build_scorer, "double", column.cast("binary"))
            + self.intercept
        )
        return 1 / (1 + exp(-margin))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` column that depends only on each row's ``text``."""
    return docs.withColumn("score", model.score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(model.score("text") < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    max_features: int = 20_000,
    penalty: float = 1.0,
    iterations: int = 30,
) -> ToxicityModel:
    """Train a classifier on ``docs`` joined by ``doc_id`` to binary ``toxic`` labels.

    At most ``max_examples`` labels are sampled by a hash of the id. The ``max_features`` n-grams
    whose counts differ most between the classes are used to fit a class-balanced logistic
    regression with an L2 ``penalty``, for up to ``iterations`` steps of L-BFGS.

    Labels that are null, are not 0 or 1, or match no document are ignored. Conflicting labels
    resolve to toxic. Null text is treated as empty, and documents are not deduplicated. If a class
    is missing or no n-gram is significant, the model predicts the smoothed toxic class prior.
    """
    label = col("toxic").cast("double")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sample = broadcast(sample_by_hash(valid_labels, max_examples, "doc_id"))
    texts = docs.select("doc_id", text_bytes().alias("text"))
    examples = checkpoint(texts.join(sample, "doc_id").drop("doc_id"))
    examples = examples.coalesce(get_core_count(docs.sparkSession))
    n_examples, n_toxic = examples.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()

    ngrams, ratios = _compute_log_count_ratios(examples, max_features)
    if not len(ngrams):
        prior = (n_toxic + 0.5) / (n_examples + 2)
        return ToxicityModel(ngrams, ratios, math.log(prior / (1 - prior)))
    class_size = when(col("label") == 1, n_toxic).otherwise(n_examples - n_toxic)
    class_weight = n_examples / 2 / class_size
    # Standardising the features would undo the log-count ratio scaling.
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty / n_examples,
        maxIter=iterations,
        standardization=False,
    )
    with cached(_vectorise_examples(examples, ngrams, ratios)) as vectors:
        lr_model = regression.fit(vectors.withColumn("weight", class_weight))
    return ToxicityModel(
        ngrams, ratios * lr_model.coefficients.toArray(), lr_model.intercept
    )


def count_ngrams(
    text: str, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-gram hashes and their counts, optionally restricted by ``prefilter``."""
    padded = f" {text.casefold()} "
    ngrams = None
    counts = None
    chunk_size = row_functions.PIECE_SIZE
    for start in range(0, len(padded), chunk_size):
        hashes = _hash_ngrams(
            padded[start : start + chunk_size + MAX_NGRAM - 1], chunk_size
        )
        mask = (
            hashes > 0
            if prefilter is None
            else prefilter.take(hashes >> (32 - _PREFILTER_BITS))
        )
        new_ngrams, new_counts = np.unique(
            hashes.compress(mask) >> (32 - HASH_BITS), return_counts=True
        )
        if start:
            new_ngrams, inverse = np.unique(
                np.concatenate((ngrams, new_ngrams)), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate((counts, new_counts)))
        ngrams, counts = new_ngrams, new_counts
    return ngrams, counts


def _hash_ngrams(chunk: str, n_starts: int) -> np.ndarray:
    """Compute polynomial hashes of the n-grams starting at the first ``n_starts`` positions.

    N-grams that span two words hash to 0. All non-alphanumeric ASCII characters map to the same
    word boundary symbol.
    """
    n_starts = min(n_starts, len(chunk))
    codes = np.frombuffer((chunk + " " * MAX_NGRAM).encode("utf-32-le"), np.uint32)
    in_word = _IS_WORD_CODE.take(codes, mode="clip")
    codes = codes * in_word + 1
    hashes = np.zeros((MAX_NGRAM + 1, n_starts), np.uint32)
    factors = np.full(n_starts, _HASH_BASE)
    for n in range(1, MAX_NGRAM + 1):
        if n > 2:
            factors *= in_word[n - 2 : n - 2 + n_starts]
        np.multiply(
            hashes[n - 1] + codes[n - 1 : n - 1 + n_starts], factors, out=hashes[n]
        )
    return hashes[MIN_NGRAM:].ravel()


def _build_feature_extractor(ngrams: np.ndarray, scales: np.ndarray) -> Callable:
    """Build a function that maps a text to its sparse feature indices and scaled values."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[ngrams >> (HASH_BITS - _PREFILTER_BITS)] = True

    def extract_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text or b"").decode(errors="replace")
        hashes, counts = count_ngrams(decoded, prefilter)
        indices = ngrams.searchsorted(hashes)
        is_feature = ngrams.take(indices, mode="clip") == hashes
        indices = indices[is_feature]
        length_norm = math.sqrt(1 + len(decoded) / LENGTH_UNIT)
        return indices, scales[indices] * (1 + np.log(counts[is_feature])) / length_norm

    return extract_features


def _count_ngrams_by_class(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each n-gram's log-scaled counts per class (clean or toxic) within a partition."""
    totals = np.zeros((2, 1 << HASH_BITS), np.float32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            ngrams, counts = count_ngrams(text.as_py().decode(errors="replace"))
            np.add.at(totals[int(label)], ngrams, 1 + np.log(counts, dtype=np.float32))
    seen = np.flatnonzero(totals.any(axis=0)).astype(np.int32)
    table = pa.table(
        {"ngram": seen, "clean": totals[0, seen], "toxic": totals[1, seen]}
    )
    yield from table.to_batches(1 << 16)


def _compute_log_count_ratios(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by G statistic and their toxic-to-clean log-count ratios."""
    counts = (
        examples.mapInArrow(
            _count_ngrams_by_class, "ngram int, clean float, toxic float"
        )
        .repartition("ngram")
        .groupBy("ngram")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    clean, toxic = col("clean"), col("toxic")
    with cached(counts):
        total_clean, total_toxic = counts.agg(F.sum(clean), F.sum(toxic)).first()
        if not (total_clean and total_toxic):
            return np.empty(0, np.uint32), np.empty(0)
        toxic_rate = total_toxic / (total_clean + total_toxic)

        def g_test_term(count: Column, expected_rate: float) -> Column:
            log_ratio = log(count / (clean + toxic) / expected_rate)
            return when(count > 0, 2 * count * log_ratio).otherwise(0.0)

        # Smooth with one pseudocount, split in proportion to class totals, to keep ratios finite.
        ratio = log((toxic + toxic_rate) / total_toxic) - log(
            (clean + 1 - toxic_rate) / total_clean
        )
        selected = (
            counts.withColumn(
                "evidence",
                g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate),
            )
            .where((col("evidence") >= MIN_CHI_SQUARED) & (col("ngram") > 0))
            .orderBy(desc("evidence"), "ngram")
            .limit(max_features)
            .select("ngram", ratio.alias("ratio"))
            .toArrow()
            .sort_by("ngram")
        )
    return selected["ngram"].to_numpy().astype(np.uint32), selected["ratio"].to_numpy()


def _vectorise_examples(
    examples: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    schema = StructType().add("label", "double").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def vectorise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract_features = _build_feature_extractor(ngrams, ratios)
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(500)
        ):
            # MLlib stores a sparse vector as (type=0, size, indices, values).
            vectors = [
                (0, len(ngrams), indices.astype(np.int32), values)
                for indices, values in (
                    extract_features(text.as_py()) for text in batch["text"]
                )
            ]
            yield pa.record_batch(
                {"label": batch["label"], "features": vectors}, arrow_schema
            )

    return examples.mapInArrow(vectorise, schema)
