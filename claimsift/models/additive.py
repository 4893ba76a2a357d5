"""Generalised linear models whose predictions are sums of per-feature contributions."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.errors import NoUsableSource
from claimsift.functions.wide import without_whole_stage_codegen
from claimsift.models.encoding import Encoding
from claimsift.storage import Journal

# L2 penalty large enough to keep the weights of rare values and collinear indicators small.
_RIDGE = 1e-3

# Newton's method converges quadratically, so after a step this small the next is negligible.
_CONVERGENCE_TOLERANCE = 1e-2


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted encoding, an intercept (a typical row's prediction) and per-feature weights.

    Scoring uses only column expressions: it needs no shuffle or Python UDF and supports streaming.
    """

    encoding: Encoding
    baseline: float
    weights: dict[str, list[float]]

    @classmethod
    def fit(
        cls, encoded_df: DataFrame, encoding: Encoding, family: str
    ) -> AdditiveModel:
        """Fit a ``binomial`` or ``gaussian`` GLM to the ``label`` column of encoded rows.

        Least squares needs one pass and iteratively reweighted least squares about five, whereas
        gradient methods need dozens.
        """
        terms = {
            field.name: field.terms(code_col)
            for code_col, field in encoding.fields.items()
        }
        inputs = F.expr(
            f"array({', '.join(term for field_terms in terms.values() for term in field_terms)})"
        )
        # Set the vector size in the metadata, or MLlib runs an extra job to infer it.
        metadata = {"ml_attr": {"num_attrs": sum(map(len, terms.values()))}}
        features = array_to_vector(inputs).alias("features", metadata=metadata)
        regression = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE, tol=_CONVERGENCE_TOLERANCE
        )
        model = regression.fit(encoded_df.select("label", features))
        coefficients = iter(model.coefficients.toArray().tolist())
        weights = {name: [next(coefficients) for _ in terms[name]] for name in terms}
        return cls(encoding, model.intercept, weights)

    def effects(self) -> dict[str, Column]:
        """Return each feature's contribution relative to the baseline, for encoded rows."""
        return {
            field.name: F.expr(field.effect(code_col, self.weights[field.name]))
            for code_col, field in self.encoding.fields.items()
        }

    def prediction(self) -> Column:
        """Return the prediction for encoded rows on the link scale, such as log odds."""
        return without_whole_stage_codegen(
            sum(self.effects().values(), F.lit(self.baseline))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file in the directory ``path``, keeping earlier versions."""
        Journal(spark, path).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AdditiveModel:
        """Load the latest model version from ``path``."""
        _, payload = Journal(spark, path).latest()
        if payload is None:
            raise NoUsableSource(f"there is no model at {path}")
        return cls(
            Encoding.from_dict(payload["encoding"]),
            payload["baseline"],
            payload["weights"],
        )
