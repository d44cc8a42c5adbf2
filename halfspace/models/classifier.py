"""Logistic regression, trained by MLlib and applied as a plain SQL formula."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfspace.frames import with_column_exprs, project
from halfspace.sources.scratch import materialize

# Scores are cut off here, which keeps every probability strictly between 0 and 1.
_MAX_SCORE = 12


def held_out(key: str) -> str:
    """Condition: the row belongs to the fifth of matches or players that is scored but never trained on."""
    return f"{key} % 5 = 0"


def clamp(value: str, lowest: float, highest: float) -> str:
    """Keep a wild feed value from dominating a fit."""
    return f"least(greatest({value}, {lowest}D), {highest}D)"


@dataclass(frozen=True)
class Classifier:
    """One intercept and one weight per feature formula for each class."""

    features: Sequence[str]
    intercepts: Sequence[float]
    weights: Sequence[Sequence[float]]

    def with_chances(self, rows: DataFrame) -> DataFrame:
        """Add ``chances``, the array of each class's probability."""
        scores = (
            " + ".join(
                [
                    f"{intercept!r}D",
                    *(
                        f"{w!r}D * ({x})"
                        for w, x in zip(weights, self.features, strict=True)
                    ),
                ]
            )
            for intercept, weights in zip(self.intercepts, self.weights, strict=True)
        )
        odds = {
            f"_odds_{n}": f"exp({clamp(score, -_MAX_SCORE, _MAX_SCORE)})"
            for n, score in enumerate(scores)
        }
        shares = ", ".join(f"{name} / ({' + '.join(odds)})" for name in odds)
        return with_column_exprs(
            with_column_exprs(rows, **odds), chances=f"array({shares})"
        ).drop(*odds)


def fit_classifier(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int,
    weight: str = "1",
    prior: float = 1.0,
) -> Classifier:
    """Fit to labels from 0 to ``classes - 1``. Features should be about 0 in a typical row and about 1 in spread.

    ``prior`` pulls the weights towards 0 with the force of that many examples. One typical row of each class is
    added, so that the fit is defined where the examples lack a class or there are none.
    """
    vector = f"array({', '.join(f'double({feature})' for feature in features)})"
    observed = project(
        examples, values=vector, label=f"double({label})", weight=f"double({weight})"
    )
    typical = project(
        examples.sparkSession.range(classes, numPartitions=1),
        values=f"array_repeat(0D, {len(features)})",
        label="double(id)",
        weight="1D",
    )
    training = materialize(observed.union(typical).hint("rebalance"))
    total_weight = training.selectExpr("sum(weight)").first()[0]
    regression = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=prior / total_weight,
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(
        training.withColumn("features", array_to_vector(col("values")))
    )
    return Classifier(
        features,
        model.interceptVector.toArray().tolist(),
        model.coefficientMatrix.toArray().tolist(),
    )
