"""Deterministic random forest training: the same rows always produce the same model."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit

TRAIN, TEST = "train", "test"

_ROWS_PER_PARTITION = 200_000


def fit_predict_probabilities(
    examples: DataFrame,
    classes: Sequence[object],
    balanced: bool = False,
    **forest_params,
) -> DataFrame:
    """Fit ``label`` on the ``features`` array where ``split`` is ``TRAIN``, then score every row.

    Adds ``probabilities``, with one entry per class in ``classes``, or null if the training set is
    empty. With ``balanced``, classes are weighted by inverse frequency. ``forest_params`` are
    passed to Spark's ``RandomForestClassifier``.
    """
    vectors = examples.withColumn("vector", array_to_vector(col("features")))
    train_df = vectors.filter(col("split") == TRAIN)
    class_counts = dict(train_df.groupBy("label").count().collect())
    if not class_counts:
        return examples.withColumn("probabilities", lit(None).cast("array<double>"))

    total = sum(class_counts.values())
    target = (array_position(lit(list(classes)), col("label")) - 1).cast("int")
    # Integer-valued weights sum exactly, regardless of task completion order.
    weights = [
        float(round(10 * total / class_counts.get(c, total))) if balanced else 1.0
        for c in classes
    ]
    labelled = train_df.select(
        "features",
        "vector",
        target.alias(
            "target",
            metadata={"ml_attr": {"type": "nominal", "num_vals": len(classes)}},
        ),
        get(lit(weights), target).alias("weight"),
    )
    # Bootstrap sampling depends on partitioning and row order, so derive both from the row values.
    partitioned_df = labelled.repartition(
        math.ceil(total / _ROWS_PER_PARTITION), "features"
    )
    sorted_df = partitioned_df.sortWithinPartitions("features", "target")
    classifier = RandomForestClassifier(
        featuresCol="vector",
        labelCol="target",
        weightCol="weight",
        seed=0,
        **forest_params,
    )
    scored = classifier.fit(sorted_df).transform(vectors)
    probabilities = vector_to_array(col("probability")).alias("probabilities")
    return scored.select(*examples.columns, probabilities)
