"""Models that predict a load job's duration and failure probability, trained on the ledger."""

from abc import ABC, abstractmethod

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from stowline.functions.file_types import COMPRESSIONS, ending
from stowline.functions.loads import FINISHED_STATUSES
from stowline.functions.text import (
    alternation_pattern,
    ascii_lower,
    regexp_extract_or_null,
)
from stowline.storage.workspace import materialize_measuring

_PACKAGING_EXTENSIONS = (*COMPRESSIONS, "zip")


class Forecast(ABC):
    """Base class for per-job predictions, written to the column given by ``name``.

    Features are hashed into ``feature_slots`` buckets, so unseen values need no vocabulary and the model's
    size doesn't grow with the ledger.
    """

    name: str
    feature_slots: int

    def applies(self) -> Column:
        """Return whether a job is eligible for training and prediction."""
        return lit(True)

    @abstractmethod
    def label(self) -> Column:
        """Return a job's training label, or null if its outcome isn't known yet."""

    @abstractmethod
    def features(self) -> dict[str, Column]:
        """Return the feature columns by name, using only data available before a job's outcome."""

    @abstractmethod
    def learner(self) -> Estimator:
        """Return an estimator that predicts ``label`` from ``features``, weighted by ``count``."""

    @abstractmethod
    def prediction(self) -> Column:
        """Return the predicted value, derived from the fitted model's output columns."""

    @abstractmethod
    def mean_error(self) -> Column:
        """Return an aggregate for the mean prediction error, ignoring unlabelled jobs."""

    def fit(self, jobs: DataFrame) -> PipelineModel | None:
        """Fit a model on the labelled jobs, or return None if there are none."""
        features = self.features()
        labelled = (
            jobs.filter(self.applies())
            .withColumns({**features, "label": self.label()})
            .dropna(subset="label")
        )
        # Collapse duplicate examples into one weighted row, so iterative estimators scan fewer rows.
        examples, metrics = materialize_measuring(
            labelled.groupBy(*features, "label").count(), rows=count("*")
        )
        if not metrics["rows"]:
            return None
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=self.feature_slots,
        )
        return Pipeline(stages=[hasher, self.learner()]).fit(examples)

    def predict(self, model: PipelineModel | None, jobs: DataFrame) -> DataFrame:
        """Return the eligible jobs with the prediction column, which is null if ``model`` is None."""
        jobs = jobs.filter(self.applies())
        if model is None:
            return jobs.withColumn(self.name, lit(None).cast("double"))
        scored = model.transform(jobs.withColumns(self.features()))
        return scored.select(*jobs.columns, self.prediction().alias(self.name))


class DurationForecast(Forecast):
    """Predicts run time by log-log regression, since it follows a power law in the input size."""

    name = "predicted_seconds"
    feature_slots = 256

    def applies(self) -> Column:
        return col("total_records") > 0

    def label(self) -> Column:
        seconds = col("completed_at") - col("started_at")
        return when((col("status") == "completed") & (seconds > 0), log(seconds))

    def features(self) -> dict[str, Column]:
        return {
            "log_records": log("total_records"),
            "syntax": col("rdf_format"),
            "packing": _packaging_format(),
        }

    def learner(self) -> Estimator:
        return LinearRegression(weightCol="count", solver="normal", regParam=0.01)

    def prediction(self) -> Column:
        # Clamp the exponent so that even extreme extrapolations stay positive and finite.
        return exp(greatest(least("prediction", lit(50.0)), lit(-50.0)))

    def mean_error(self) -> Column:
        return avg(F.abs(log(self.name) - self.label()))


class FailureForecast(Forecast):
    """Predicts load failures, which are mostly caused by unsupported packaging or a misdetected RDF format."""

    name = "failure_probability"
    feature_slots = 4096

    def label(self) -> Column:
        status = col("status")
        return when(
            status.isin(*FINISHED_STATUSES), (status == "failed").cast("double")
        )

    def features(self) -> dict[str, Column]:
        extension = ascii_lower(
            regexp_extract_or_null(
                col("file_path"),
                rf"(?i)\.([a-z0-9]+)(?:\.{alternation_pattern(_PACKAGING_EXTENSIONS)})?\z",
            )
        )
        return {
            "syntax": col("rdf_format"),
            "packing": _packaging_format(),
            "named": concat_ws(" ", "rdf_format", extension),
        }

    def learner(self) -> Estimator:
        return LogisticRegression(
            weightCol="count", family="binomial", regParam=0.01, maxIter=30, tol=1e-4
        )

    def prediction(self) -> Column:
        return vector_to_array(col("probability"))[1]

    def mean_error(self) -> Column:
        return avg((col(self.name) - self.label()) ** 2)


def _packaging_format() -> Column:
    path = col("file_path")
    return when(
        path.isNotNull(), coalesce(ending(path, _PACKAGING_EXTENSIONS), lit("plain"))
    )
