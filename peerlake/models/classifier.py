"""Binary classifier shared by the prediction jobs."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGULARIZATION = 0.01


def with_predicted_probability(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the probability that `label_col` is true, using logistic regression.

    The model is fitted on `train_df`. If either class is missing from it, every row gets the
    Laplace-smoothed positive rate instead.
    """
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            output_col, F.lit((num_positives + 1) / (num_examples + 2))
        )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    estimator = LogisticRegression(regParam=REGULARIZATION, tol=1e-4)
    labeled_df = train_df.withColumn("label", F.col(label_col).cast("int"))
    model = estimator.fit(assembler.transform(labeled_df))
    # Scoring with a column expression uses codegen and avoids serializing the training summary.
    weights = model.coefficients.toArray().tolist()
    terms = [F.col(feature) * weight for feature, weight in zip(features, weights)]
    return df.withColumn(
        output_col, 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )
