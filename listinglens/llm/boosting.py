"""MLlib's gradient-boosted trees over an array of features, for any number of examples."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.columns import unique_column_name
from listinglens.sources.workspace import materialize

# Every level of every tree is a job, so small tasks would cost more to start than to run.
_EXAMPLES_PER_TASK = 25_000
_MIN_EXAMPLES_PER_LEAF = 3


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble, or only the share of positives if there were not two classes to part."""

    ensemble: GBTClassificationModel | None
    positive_share: float

    def with_probability(
        self, rows: DataFrame, features: Column, name: str
    ) -> DataFrame:
        """``rows`` with the probability of the positive class as the column ``name``."""
        if self.ensemble is None:
            return rows.withColumn(name, F.lit(self.positive_share))
        vector = unique_column_name(rows, "vector")
        classes = unique_column_name(rows, "classes")
        scorer = self.ensemble.copy().setFeaturesCol(vector).setProbabilityCol(classes)
        scorer.setPredictionCol("").setRawPredictionCol("")
        scored = scorer.transform(rows.withColumn(vector, array_to_vector(features)))
        return scored.withColumn(name, vector_to_array(F.col(classes))[1]).drop(
            vector, classes
        )


def fit_boosted_trees(
    examples: DataFrame, *, trees: int = 25, depth: int = 4, learning_rate: float = 0.3
) -> BoostedTrees:
    """Fit to a bounded sample of ``features`` (an array of doubles) and ``label`` (0 or 1)."""
    # Many examples may be equal, such as those of copies. They become one with a weight.
    examples = materialize(examples.groupBy("features", "label").count())
    weight = F.col("count")
    distinct, total, positives = examples.agg(
        F.count("*"),
        F.zeroifnull(F.sum(weight)),
        F.zeroifnull(F.sum(weight * F.col("label"))),
    ).first()
    if positives in (0, total):
        return BoostedTrees(None, positives / max(total, 1))

    # MLlib samples its split points by position, so the layout must follow from the rows alone.
    laid_out = examples.repartition(
        ceil(distinct / _EXAMPLES_PER_TASK), "features", "label"
    )
    laid_out = laid_out.sortWithinPartitions("features", "label")
    vectors = materialize(
        laid_out.withColumn("features", array_to_vector(F.col("features")))
    )
    learner = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        weightCol="count",
        minWeightFractionPerNode=min(_MIN_EXAMPLES_PER_LEAF / total, 0.25),
        maxBins=64,
        seed=1,
    )
    return BoostedTrees(learner.fit(vectors), positives / total)
