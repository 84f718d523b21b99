"""Gradient-boosted tree classifier for candidate PII spans, with a calibrated threshold per PII type.

The trees are trained with Spark ML and exported as a single SQL expression, so candidates are scored
within their document's row and the model is plain data that can be serialised as JSON.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from chicane.llm.corpus import text_or_empty
from chicane.llm.pii_candidates import (
    CANDIDATE_RECOGNIZERS,
    extract_features,
    find_candidates,
)
from chicane.llm.pii_examples import generate_synthetic_examples
from chicane.sources.storage import Workspace


@dataclass(frozen=True)
class PiiModel:
    """A trained PII classifier and its per-type decision thresholds.

    `margin` is a SQL expression over the `candidate.features` array. A type with no threshold is never accepted.
    """

    margin: str
    thresholds: dict[str, float]

    def accepted(self, candidates_col: str) -> Column:
        """Filter an array column to the candidates whose margin meets the threshold for their `kind`."""
        cases = "".join(
            f" WHEN '{kind}' THEN {threshold!r}D"
            for kind, threshold in self.thresholds.items()
        )
        predicate = (
            f"{self.margin} >= CASE candidate.kind{cases} END" if cases else "false"
        )
        return expr(f"filter({candidates_col}, candidate -> {predicate})")


def fit_pii_model(
    labelled: DataFrame,
    min_precision: float = 0.98,
    max_examples: int = 200_000,
    trees: int = 20,
    depth: int = 5,
) -> PiiModel:
    """Fit a model on rows of `text` and ground-truth `spans`, an array of `kind`, `start` and `end` structs.

    A candidate is positive if it overlaps a labelled span of the same type, and negative if it overlaps no
    labelled span. Up to `max_examples` of these are sampled by hash. Two thirds train the trees, and the rest
    calibrate each type's threshold to the lowest positive margin that achieves `min_precision`.
    """
    exploded = explode(find_candidates(text_or_empty(), CANDIDATE_RECOGNIZERS)).alias(
        "found"
    )
    candidates = labelled.select(xxhash64("text").alias("lot"), "spans", exploded)
    candidate = col("found")
    overlapping_spans = coalesce(
        F.filter(
            "spans",
            lambda span: (span.start < candidate.end) & (candidate.start < span.end),
        ),
        array(),
    )
    is_positive = array_contains(overlapping_spans["kind"], candidate.kind)
    feature_struct = struct(
        candidate.kind.alias("kind"), extract_features(candidate).alias("features")
    ).alias("candidate")
    examples = candidates.where(is_positive | (size(overlapping_spans) == 0)).select(
        "lot", feature_struct, is_positive.cast("int").alias("label")
    )

    with Workspace(labelled.sparkSession, "pii-model") as workspace:
        sample = workspace.save(
            examples.orderBy("lot", "candidate").limit(max_examples)
        )
        is_holdout = pmod("lot", lit(3)) == 0
        training = sample.where(~is_holdout).select(
            array_to_vector(col("candidate.features")).alias("x"), "label"
        )
        gbt_model = GBTClassifier(
            featuresCol="x", maxIter=trees, maxDepth=depth, stepSize=0.4, seed=0
        ).fit(training)
        tree_dumps = (
            iter(tree.toDebugString.splitlines()[1:]) for tree in gbt_model.trees
        )
        margin_sql = " + ".join(map(_tree_to_sql, tree_dumps, gbt_model.treeWeights))

        # The trees are too large for codegen. A lambda forces interpreted evaluation, as at inference time.
        candidate_margin = expr(
            f"transform(array(candidate), candidate -> {margin_sql})[0]"
        )
        scored = sample.where(is_holdout).select(
            "candidate.kind", candidate_margin.alias("margin"), "label"
        )
        cumulative_precision = avg("label").over(
            Window.partitionBy("kind").orderBy(desc("margin"))
        )
        next_margin = lead("margin").over(
            Window.partitionBy("kind").orderBy(desc("margin"))
        )
        # Set the threshold midway to the next lower margin to allow for unseen examples near the boundary.
        midpoint = (col("margin") + greatest(next_margin, lit(0.0))) / 2
        precision_curve = scored.where("margin > 0").select(
            "kind", cumulative_precision.alias("precision"), midpoint.alias("threshold")
        )
        thresholds = (
            precision_curve.where(col("precision") >= min_precision)
            .groupBy("kind")
            .agg(F.min("threshold"))
        )
        return PiiModel(margin_sql, dict(thresholds.collect()))


@cache
def default_pii_model(spark: SparkSession) -> PiiModel:
    """Return the default model, fitted on synthetic examples once per session."""
    with Workspace(spark, "pii-examples") as workspace:
        return fit_pii_model(workspace.save(generate_synthetic_examples(spark)))


def _tree_to_sql(lines: Iterator[str], weight: float) -> str:
    """Convert the next subtree of `toDebugString` output to SQL. Expects one line per `If`, `Else` and `Predict`."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{weight * float(line.removeprefix('Predict: '))!r}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines, weight)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, weight)
    return f"if(candidate.features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"
