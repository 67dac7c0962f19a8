"""Train, save and apply a linear model over named feature columns."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardhouse.runtime.files import Folder

NUM_HASHED_FEATURES = 1 << 14
"""Size of the hashed feature vector. Hashing keeps model size independent of the data, and unseen categories need no
special handling."""

_MODEL_CARD_FILE = "model_card.json"
_WEIGHTS_DIR = "weights"


@dataclass(frozen=True)
class LinearModel:
    """Specification of an L2-regularized (ridge) model. Training examples need the feature columns and a ``label``.

    Attributes:
        numeric: numeric feature columns, at roughly unit scale; nulls are imputed as 0.
        categorical: categorical feature columns of any type; null is its own category.
        is_classifier: whether to predict the positive-class probability with logistic regression instead of a
            continuous value.
        without_examples: the fallback prediction when the training set is empty.
        shrinkage: regularization strength, expressed as a number of examples. Rare categories therefore get small
            weights, and the penalty weakens as the training set grows.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    is_classifier: bool
    without_examples: float
    shrinkage: float

    @property
    def features(self) -> list[str]:
        """The names of all feature columns."""
        return [*self.numeric, *self.categorical]

    def train(self, examples: DataFrame, model_path: str) -> None:
        """Fit on all examples (read twice) and save to ``model_path``, which must not already contain a model."""
        model_folder = Folder(examples.sparkSession, model_path)
        train_df = examples.withColumn("label", col("label").cast("double"))
        num_examples, min_label, max_label = train_df.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            constant = min_label if num_examples else self.without_examples
        else:
            constant = None
            self._estimator(num_examples).fit(self._vectorized(train_df)).save(
                f"{model_folder.path}/{_WEIGHTS_DIR}"
            )
        model_folder.publish_text(
            _MODEL_CARD_FILE,
            json.dumps(
                {
                    "features": self.features,
                    "examples": num_examples,
                    "constant": constant,
                }
            ),
        )

    def score(self, examples: DataFrame, model_path: str) -> DataFrame:
        """Add a non-null ``estimate`` column with the predictions of the model saved at ``model_path``."""
        model_folder = Folder(examples.sparkSession, model_path)
        model_card = json.loads(model_folder.read_text(_MODEL_CARD_FILE))
        if model_card["features"] != self.features:
            raise ValueError(
                f"The model in {model_path} was trained on other features: {model_card['features']}"
            )
        if model_card["constant"] is not None:
            return examples.withColumn("estimate", lit(float(model_card["constant"])))

        model_class = (
            LogisticRegressionModel if self.is_classifier else LinearRegressionModel
        )
        estimate = (
            vector_to_array("probability")[1]
            if self.is_classifier
            else col("prediction")
        )
        scored = model_class.load(f"{model_folder.path}/{_WEIGHTS_DIR}").transform(
            self._vectorized(examples)
        )
        return scored.select(*examples.columns, estimate.alias("estimate"))

    def _vectorized(self, df: DataFrame) -> DataFrame:
        imputed = df.selectExpr(
            "*",
            *(
                f"coalesce(double({name}), 0) AS feature_{name}"
                for name in self.numeric
            ),
            *(
                f"coalesce(concat('=', {name}), 'missing') AS feature_{name}"
                for name in self.categorical
            ),
        )
        input_cols = [f"feature_{name}" for name in self.features]
        return FeatureHasher(
            numFeatures=NUM_HASHED_FEATURES, inputCols=input_cols, outputCol="features"
        ).transform(imputed)

    def _estimator(self, num_examples: int) -> Estimator:
        params = {
            "regParam": self.shrinkage / num_examples,
            "standardization": False,
            "maxIter": 40,
            "tol": 1e-4,
        }
        return (
            LogisticRegression(**params)
            if self.is_classifier
            else LinearRegression(**params)
        )
