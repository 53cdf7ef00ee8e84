"""Binary classification from numeric features and categorical group effects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from clipscribe.operators.joins import lookup_join, union_all
from clipscribe.sources.output import Draft
from clipscribe.sources.scratch import pin
from clipscribe.sources.tables import Snapshot

# Standard deviation of the normal prior on each group's log-odds effect.
_EFFECT_SPREAD = 0.4


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression with an additive effect for each value of the group columns.

    The cardinality of groups such as users grows with the data, so effects are joined as tables
    rather than held in a vector on one machine. Unseen and null values have no effect.
    """

    intercept: float
    weights: dict[str, float]
    effects: dict[str, DataFrame]

    @classmethod
    def train(
        cls,
        run: Draft,
        examples: DataFrame,
        feature_cols: Sequence[str],
        group_cols: Sequence[str],
    ) -> "RiskModel":
        """Train on rows with a boolean ``label`` and publish the model as the run's output.

        Each group column's effects are fitted with one penalized Newton step from the current
        model, which shrinks the effects of groups with few examples towards zero.
        """
        model = cls(*_fit_regression(examples, feature_cols), effects={})
        newton_step = (
            "sum(double(label) - probability)"
            f" / (sum(probability * (1 - probability)) + {_EFFECT_SPREAD**-2}D)"
        )
        for group_col in group_cols:
            scored = model.score(examples.filter(f"{group_col} IS NOT NULL"))
            effects = scored.groupBy(group_col).agg(
                expr(f"{newton_step} AS {group_col}_effect")
            )
            model.effects[group_col] = run.save(f"{group_col}_effects", effects)
        snapshot = run.publish(
            intercept=model.intercept, weights=model.weights, groups=group_cols
        )
        return cls._from_snapshot(snapshot)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        """Load the model from a training run's output folder."""
        return cls._from_snapshot(Snapshot.newest(spark, folder))

    def score(self, df: DataFrame) -> DataFrame:
        """Add each row's predicted ``probability``."""
        terms = [
            f"{self.intercept!r}D",
            *(f"{w!r}D * {name}" for name, w in self.weights.items()),
        ]
        scored = df
        for group_col, effects in self.effects.items():
            scored = lookup_join(scored, effects, [group_col])
            terms.append(f"coalesce({group_col}_effect, 0)")
        return scored.selectExpr(
            *df.columns, f"1 / (1 + exp(-({' + '.join(terms)}))) AS probability"
        )

    @classmethod
    def _from_snapshot(cls, snapshot: Snapshot) -> "RiskModel":
        effects = {
            group_col: snapshot.read(f"{group_col}_effects")
            for group_col in snapshot.facts["groups"]
        }
        return cls(snapshot.facts["intercept"], snapshot.facts["weights"], effects)


def _fit_regression(
    examples: DataFrame, feature_cols: Sequence[str]
) -> tuple[float, dict[str, float]]:
    # Aggregate duplicate examples into one weighted row to keep the solver's many iterations cheap.
    weighted_examples = examples.groupBy("label", *feature_cols).agg(
        expr("double(count(*)) AS weight")
    )
    # A pseudocount of 0.5 per label keeps the fit finite when one label never occurs.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS label", *(f"0D AS {name}" for name in feature_cols), "0.5D AS weight"
    )
    feature_vector = array_to_vector(array(*feature_cols).cast("array<double>"))
    training_data = pin(union_all([weighted_examples, prior])).select(
        col("label").cast("double"), feature_vector.alias("features"), "weight"
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        training_data
    )
    return model.intercept, dict(
        zip(feature_cols, model.coefficients.toArray().tolist())
    )
