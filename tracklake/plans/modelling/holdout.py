"""The main modelling job: fit the forest on the train split and evaluate it on the test split."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, var_pop, when

from tracklake.operators.frames import null_profile
from tracklake.plans.modelling.examples import LABEL, fill_missing, train_test_split
from tracklake.plans.modelling.forest import (
    FULL_FOREST,
    MODEL_DATASET,
    ForestSize,
    PopularityModel,
)
from tracklake.plans.modelling.metrics import mean_squared_error, r_squared
from tracklake.sources.scratch import materialize
from tracklake.sources.store import Store


class HoldoutRun:
    """A model fitted on the train split of ``examples``, with reports on the test split."""

    def __init__(self, examples: DataFrame, size: ForestSize = FULL_FOREST) -> None:
        self._frame = materialize(examples)
        split_df = train_test_split(fill_missing(self._frame))
        self._train = split_df.where(col("split") == "train")
        self.model = PopularityModel.fit(self._train, size)
        predictions = self.model.predict(split_df.where(col("split") == "test"))
        self._test = predictions.withColumn("residual", col(LABEL) - col("predicted"))

    def scored(self) -> DataFrame:
        """Return all rows with their ``split``; test rows have ``predicted`` and ``residual``."""
        return self._train.unionByName(self._test, allowMissingColumns=True)

    def metrics(self) -> DataFrame:
        """Return one row: total and test row counts, and test label variance, MSE and R-squared."""
        actual = when(col("split") == "test", col(LABEL))
        predicted = col("predicted")
        return self.scored().agg(
            count("*").alias("frame_rows"),
            count(actual).alias("test_rows"),
            var_pop(actual).alias("test_variance"),
            mean_squared_error(actual, predicted).alias("mse"),
            r_squared(actual, predicted).alias("r2"),
        )

    def residual_profile(self) -> DataFrame:
        """Aggregate test predictions and residuals by actual value to bound the output size."""
        actual = col(LABEL)
        predicted = col("predicted")
        return (
            self.scored()
            .groupBy(actual.alias("actual"))
            .agg(
                count("*").alias("frame_rows"),
                count_if(col("split") == "test").alias("test_rows"),
                avg(predicted).alias("mean_predicted"),
                avg("residual").alias("mean_residual"),
                mean_squared_error(actual, predicted).alias("mse"),
            )
        )

    def write_results(self, store: Store) -> None:
        """Write the model, test predictions and reports as a single new version."""
        self._test = materialize(self._test)
        store.add_version(
            {
                MODEL_DATASET: self.model,
                "test_predictions": self._test,
                "metrics": self.metrics(),
                "top_features": self.model.top_features(),
                "residual_profile": self.residual_profile(),
                "null_profile": null_profile(self._frame),
            }
        )
