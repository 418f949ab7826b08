"""An additive model for high-cardinality factors, such as vendors and stores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillbook.operators.joins import lookup_join
from tillbook.sinks.scratch import stage


@dataclass(frozen=True)
class Factor:
    """Key columns with one effect per level, shrunk towards 0 by ``shrinkage`` pseudo-observations."""

    keys: tuple[str, ...]
    shrinkage: float = 0.0


class AdditiveModel:
    """Predicts the intercept ``base`` plus one effect per factor, each fitted in turn to the remaining residuals.

    Effects are grouped means stored as DataFrames, so the model scales to high-cardinality and
    skewed factors. Null levels and levels unseen in training have no effect.
    """

    def __init__(
        self, train_df: DataFrame, factors: Sequence[Factor], base: float = 0.0
    ) -> None:
        """Fit to rows with a ``target`` and a ``weight``; rows with identical factor levels may be averaged first."""
        self._base = base
        self._effects: list[tuple[Factor, DataFrame]] = []
        for factor in factors:
            effect = expr(
                f"sum(weight * (target - prediction)) / (sum(weight) + {factor.shrinkage}) AS effect"
            )
            self._effects.append(
                (
                    factor,
                    stage(self.predict(train_df).groupBy(*factor.keys).agg(effect)),
                )
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        scored = df.withColumn("prediction", lit(self._base))
        for factor, effects in self._effects:
            scored = lookup_join(scored, effects, factor.keys, keys_from=df)
            scored = scored.selectExpr(
                *df.columns, "prediction + coalesce(effect, 0) AS prediction"
            )
        return scored
