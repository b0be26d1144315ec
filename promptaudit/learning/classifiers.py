"""Train, save and apply Spark ML binary classification pipelines."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from promptaudit.sources.scratch import materialize_measured

LOGISTIC_REGRESSION = "logistic_regression"
BASE_RATE = "base_rate"


def train_and_save(
    train_df: DataFrame, stages: Sequence[Estimator | Transformer], model_dir: str
) -> tuple[PipelineModel, str]:
    """Fit a pipeline on the boolean `label`, save it and return (reloaded model, method name).

    If the training data does not contain both classes, fall back to a constant model that
    predicts the base rate with Laplace (add-one) smoothing.
    """
    train_df, (row_count, positive_count) = materialize_measured(
        train_df.withColumn("label", col("label").cast("double")),
        count("*"),
        count_if(col("label") == 1),
    )
    method = LOGISTIC_REGRESSION if 0 < positive_count < row_count else BASE_RATE
    if method == BASE_RATE:
        rate = (positive_count + 1) / (row_count + 2)
        base_rate_sql = (
            f"select *, array({1 - rate}d, {rate}d) as probability from __THIS__"
        )
        stages = [SQLTransformer(statement=base_rate_sql)]
    Pipeline(stages=list(stages)).fit(train_df).write().overwrite().save(model_dir)
    return PipelineModel.load(model_dir), method


def with_probability(
    model: PipelineModel, df: DataFrame, output_column: str
) -> DataFrame:
    """Add the predicted probability of the positive class.

    Round to six decimal places, since further digits only reflect task order during training.
    """
    scored_df = model.transform(df)
    probabilities = col("probability")
    if isinstance(scored_df.schema["probability"].dataType, VectorUDT):
        probabilities = vector_to_array(probabilities)
    return scored_df.select(
        *df.columns, F.round(probabilities[1], 6).alias(output_column)
    )
