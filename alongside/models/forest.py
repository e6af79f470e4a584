"""A reproducible random forest classifier for tables with one row of numeric features per key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.functions.geo import clamp

TREES, DEPTH, SEED = 40, 8, 1
TRAINING_ROWS_PER_TASK = 100_000


def holdout_split(key_col: str) -> Column:
    """Deterministically assign 25% of keys to 'test' and the rest to 'train', by MD5 hash."""
    return F.when(F.substring(F.md5(key_col), 1, 1) <= "3", "test").otherwise("train")


def prepare_features(features: Mapping[str, Column]) -> list[Column]:
    """Impute -1 for null and NaN, clamp to a finite range, and round off floating-point noise caused by row order."""

    def sanitize(value: Column) -> Column:
        imputed = F.coalesce(F.nanvl(value.cast("double"), F.lit(None)), F.lit(-1.0))
        return F.rint(clamp(imputed, -1e12, 1e12) * 1e6) / 1e6

    return [sanitize(value).alias(name) for name, value in features.items()]


def train_forest(
    train_df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    path: str,
) -> bool:
    """Train a classifier for the string column `label_col` and save it to `path`. Return False if there are no rows."""
    count = train_df.count()
    if count == 0:
        return False
    # Bootstrap samples are drawn per partition, so partitioning and row order must depend only on the keys.
    ordered = train_df.repartition(
        math.ceil(count / TRAINING_ROWS_PER_TASK), key_col
    ).sortWithinPartitions(key_col)
    stages = [
        StringIndexer(
            inputCol=label_col,
            outputCol="label_index",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        RandomForestClassifier(
            labelCol="label_index",
            numTrees=TREES,
            maxDepth=DEPTH,
            minInstancesPerNode=2,
            seed=SEED,
        ),
    ]
    Pipeline(stages=stages).fit(ordered).save(path)
    return True


def apply_forest(df: DataFrame, path: str | None) -> DataFrame:
    """Add `chances`, a map from each label seen in training to its probability. It is null if `path` is None."""
    if path is None:
        return df.withColumn("chances", F.lit(None).cast("map<string, double>"))
    model = PipelineModel.load(path)
    labels = list(model.stages[0].labelsArray[0])
    probabilities = F.map_from_arrays(
        F.lit(labels), F.slice(vector_to_array(F.col("probability")), 1, len(labels))
    )
    return model.transform(df).select(*df.columns, probabilities.alias("chances"))
