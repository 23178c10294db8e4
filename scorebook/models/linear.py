"""Linear models that are fitted with MLlib, stored as a table of weights and applied as plain SQL."""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from scorebook.operators.joins import create_literal_df
from scorebook.schemas import MART_LAYER, TableSpec
from scorebook.sources.warehouse import Warehouse

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """A named generalized linear model. ``features`` maps feature names to SQL expressions over the input rows.

    ``family`` is 'gaussian' to predict a value or 'binomial' to predict log odds. ``penalty`` is the L2
    regularization strength. It is divided by the row count, so its effect shrinks as the training set grows.
    """

    name: str
    features: dict[str, str]
    family: str
    penalty: float

    @property
    def spec(self) -> TableSpec:
        return TableSpec(
            self.name,
            MART_LAYER,
            {"feature": "string", "weight": "double"},
            key=("feature",),
        )

    def fit(self, warehouse: Warehouse, train_df: DataFrame, label: Column) -> None:
        """Fit the model on ``train_df`` and save its weights. Empty input saves a model with no weights."""
        features_df = train_df.select(
            label.cast("double").alias("label"),
            *(
                expr(sql).cast("double").alias(name)
                for name, sql in self.features.items()
            ),
        )
        row_count, min_label, max_label = features_df.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()
        weights = {}
        if row_count and min_label < max_label:
            weights = self._fitted_weights(features_df, row_count)
        elif row_count and self.family == "gaussian":
            weights = {INTERCEPT: min_label}
        warehouse.table(self.spec).replace(
            create_literal_df(warehouse.spark, weights.items(), self.spec.columns)
        )

    def prediction(self, warehouse: Warehouse) -> Column:
        """Return the saved model's linear predictor as a column, or null if it has no weights."""
        weights = dict(warehouse.read(self.spec).collect())
        if not weights:
            return lit(None).cast("double")
        terms = (
            expr(sql) * weights.get(name, 0.0) for name, sql in self.features.items()
        )
        return reduce(add, terms, lit(weights[INTERCEPT]))

    def _fitted_weights(
        self, features_df: DataFrame, row_count: int
    ) -> dict[str, float]:
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        regression = GeneralizedLinearRegression(
            family=self.family, regParam=self.penalty / row_count, tol=1e-4
        )
        # Repartition to use all cores: the input has few files, but each iteration is a CPU-heavy full scan.
        num_partitions = features_df.sparkSession.sparkContext.defaultParallelism
        vectors = (
            assembler.transform(features_df.repartition(num_partitions))
            .select("label", "features")
            .persist()
        )
        try:
            model = regression.fit(vectors)
        finally:
            vectors.unpersist()
        return {
            INTERCEPT: model.intercept,
            **dict(zip(self.features, model.coefficients.tolist())),
        }
