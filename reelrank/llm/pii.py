"""PII detection and redaction with gradient-boosted trees, using only DataFrame and SQL operations.

High-recall generators produce overlapping candidate spans. The trees score each candidate on format
and context features, a sigmoid calibrates the score to a probability, and a per-kind threshold
selects the spans to redact. Spans that pass strict format validation are always selected.

The trees are trained with MLlib and compiled to a SQL expression over each row's candidates, so a
corpus is redacted in a single scan, with no shuffle and no Python on the executors.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode_outer,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelrank.llm.array_sql import let, prefix_scan_sql
from reelrank.llm.columns import sample_by_hash, unique_column_name
from reelrank.llm.pii_candidates import PII_KINDS, candidates_sql, raw_matches_sql
from reelrank.llm.pii_examples import generate_synthetic_examples
from reelrank.runtime import checkpoint

N_TREES = 20
TREE_DEPTH = 5
# Texts are hashed into this many folds; one is held out from training for calibration.
CALIBRATION_FOLDS = 4
# Lower bound on all thresholds: a span is redacted only if it is more likely PII than not.
MIN_PROBABILITY = 0.5

_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class PiiDetector(NamedTuple):
    """A SQL expression for the probability of candidate ``c``, and a threshold per PII kind."""

    probability_sql: str
    thresholds: dict[str, float]


def find_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, in which each span is replaced by ``[KIND]``.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``certain`` (it passed
    strict validation) and ``probability``. Spans are sorted by start. ``certain`` spans are always
    kept. A predicted span is dropped if another span covers it; among spans with equal offsets, the
    most probable is kept. Overlapping spans are replaced by a single placeholder.

    Null text has no spans and stays null. Rows are processed independently.
    """
    temp_col = unique_column_name(docs, "candidates")
    return (
        _with_candidates(docs, temp_col)
        .withColumn(temp_col, expr(_filter_candidates_sql(temp_col, detector)))
        .withColumn("pii_spans", expr(_drop_covered_spans_sql(temp_col)))
        .withColumn("redacted_text", expr(_redacted_sql("text", "pii_spans")))
        .drop(temp_col)
    )


def fit_pii_detector(
    docs: DataFrame,
    annotated: DataFrame | None = None,
    max_documents: int = 5_000,
    n_synthetic: int = 10_000,
    min_precision: float = 0.95,
    seed: int = 0,
) -> PiiDetector:
    """Fit a PII detector on a corpus. Annotations are optional.

    Up to ``max_documents`` documents are sampled. Their ``certain`` spans are positive examples,
    and their text provides context for ``n_synthetic`` synthetic PII values and hard negatives.
    If ``annotated`` is given, up to ``max_documents`` of its rows are added. Each must have a
    ``text`` and all of its ground-truth ``spans`` (``kind``, ``start`` and ``end``).

    Each kind uses the lowest threshold that reaches ``min_precision`` on held-out examples. If none
    does, only its ``certain`` spans are redacted. An empty corpus still yields a working detector.
    """
    sample = checkpoint(
        sample_by_hash(docs, max_documents, "doc_id", "text").select("text")
    )
    texts = generate_synthetic_examples(sample, n_synthetic, seed)
    if annotated is not None:
        annotated_sample = sample_by_hash(annotated, max_documents, "text").select(
            "text", "spans"
        )
        texts = texts.unionByName(annotated_sample)
    examples = _labelled_candidates(texts.unionByName(sample, allowMissingColumns=True))

    training = examples.filter("NOT held_out").withColumn(
        "features", array_to_vector("c.features")
    )
    classifier = GBTClassifier(
        weightCol="count", maxIter=N_TREES, maxDepth=TREE_DEPTH, stepSize=0.5, seed=seed
    )
    margin = _trees_sql(classifier.fit(training))
    held_out = checkpoint(
        examples.filter("held_out").selectExpr(
            "c.kind", "label", "count", f"{margin} AS margin"
        )
    )
    sigmoid = _fit_platt_scaling(held_out)
    scored = held_out.withColumn("probability", expr(sigmoid.format("margin")))
    return PiiDetector(
        sigmoid.format(margin), _compute_thresholds(scored, min_precision)
    )


def _with_candidates(texts: DataFrame, output_col: str) -> DataFrame:
    with_matches = texts.withColumn(output_col, expr(raw_matches_sql("text")))
    return with_matches.withColumn(output_col, expr(candidates_sql(output_col)))


def _labelled_candidates(texts: DataFrame) -> DataFrame:
    """Return candidates ``c``, grouped by kind and features, with their ``label`` and ``count``.

    Where ``spans`` is null, only ``certain`` candidates are labelled. Partial matches inside a
    ground-truth span of the same kind are also left unlabelled: they look valid, and the full span
    covers them. The result is small, so it is sorted in a single partition to make training
    deterministic on any cluster.
    """
    is_contained = (
        "exists(spans, s -> s.kind = c.kind AND s.start <= c.start AND s.end >= c.end)"
    )
    is_exact_match = (
        "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
    )
    return checkpoint(
        _with_candidates(checkpoint(texts), "candidates")
        .select(
            xxhash64("text").alias("draw"),
            "spans",
            explode_outer("candidates").alias("c"),
        )
        .filter(
            f"c IS NOT NULL AND (c.certain OR {is_exact_match} OR NOT {is_contained})"
        )
        .groupBy(
            struct("c.kind", "c.features").alias("c"),
            expr(f"double(c.certain OR {is_exact_match})").alias("label"),
            (pmod("draw", CALIBRATION_FOLDS) == 0).alias("held_out"),
        )
        .count()
        .repartition(1)
        .sortWithinPartitions("c", "label", "held_out")
    )


def _trees_sql(model: GBTClassificationModel) -> str:
    """Compile the weighted sum of the trees to SQL by parsing MLlib's preorder debug strings."""

    def compile_node(lines: Iterator[str], weight: float) -> str:
        line = next(lines)
        if not (split := _TREE_SPLIT_PATTERN.search(line)):
            return f"{weight * float(line.split()[-1])!r}D"
        left = compile_node(lines, weight)
        _ = next(lines)
        right = compile_node(lines, weight)
        return f"if(c.features[{split[1]}] <= {split[2]}D, {left}, {right})"

    trees = zip(model.trees, model.treeWeights)
    return " + ".join(
        compile_node(iter(t.toDebugString.splitlines()[1:]), w) for t, w in trees
    )


def _fit_platt_scaling(held_out: DataFrame) -> str:
    """Fit Platt scaling (Platt, 1999) and return a SQL template mapping margin to probability."""
    margins = held_out.withColumn("features", array_to_vector(array("margin")))
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(margins)
    return f"1 / (1 + exp(-({float(model.coefficients[0])!r}D * ({{}}) + {model.intercept!r}D)))"


def _compute_thresholds(scored: DataFrame, min_precision: float) -> dict[str, float]:
    """Set each kind's threshold midway between the lowest acceptable score and the next lower."""
    window = Window.partitionBy("kind").orderBy(desc("probability"))
    next_lower = lead("probability", default=0.0).over(window)
    threshold = greatest((col("probability") + next_lower) / 2, lit(MIN_PROBABILITY))
    n_true_positives, n_predicted = (
        F.sum(n).over(window) for n in (expr("label * count"), "count")
    )
    return dict(
        scored.filter(col("probability") >= MIN_PROBABILITY)
        .withColumns(
            {"precision": n_true_positives / n_predicted, "threshold": threshold}
        )
        .filter(col("precision") >= min_precision)
        .groupBy("kind")
        .agg(F.min("threshold"))
        .collect()
    )


def _filter_candidates_sql(candidates: str, detector: PiiDetector) -> str:
    """Build SQL for accepted spans, sorted by start, then longest, certain, most probable first."""
    thresholds = ", ".join(
        f"'{kind}', {detector.thresholds.get(kind, 2.0)!r}D" for kind in PII_KINDS
    )
    scored = f"""transform({candidates}, c -> named_struct(
        'kind', c.kind, 'start', c.start, 'end', c.end, 'certain', c.certain,
        'probability', if(c.certain, 1D, {detector.probability_sql})))"""
    accepted = f"filter({scored}, s -> s.certain OR s.probability >= map({thresholds})[s.kind])"
    sort_key = "struct(s.start, -s.end, NOT s.certain, -s.probability, s AS span)"
    return f"sort_array(transform({accepted}, s -> {sort_key})).span"


def _running_max_end_sql(spans: str) -> str:
    """Build SQL for the running maximum of ``end`` before each span and after the last one."""
    return prefix_scan_sql(f"{spans}.end", "greatest({}, {})")


def _drop_covered_spans_sql(spans: str) -> str:
    uncovered = "filter(spans, (s, n) -> s.certain OR s.end > reach[n])"
    return let(uncovered, spans=spans, reach=_running_max_end_sql("spans"))


def _redacted_sql(text: str, spans: str) -> str:
    """Build SQL that redacts spans, slicing UTF-32 for constant-time access to code points."""

    def substring_sql(start: str, end: str) -> str:
        # The decoder strips a leading byte-order mark, so prepend one to preserve any in the text.
        code_points = f"substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {code_points}), 'UTF-32')"

    replaced = (
        f"concat({substring_sql('reach[n]', 's.start')}, '[', upper(s.kind), ']')"
    )
    segments = f"transform(spans, (s, n) -> if(s.start < reach[n], '', {replaced}))"
    suffix = substring_sql("element_at(reach, -1)", "int(length(wide) / 4)")
    redacted = let(
        f"concat(array_join({segments}, ''), {suffix})",
        wide=f"encode(make_valid_utf8({text}), 'UTF-32')",
        reach=_running_max_end_sql("spans"),
    )
    return let(f"if(size(spans) = 0, {text}, {redacted})", spans=spans)
