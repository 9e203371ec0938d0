"""Predict the probability that a chat receives a low rating or needs a human agent.

Both models are logistic regressions on hashed categorical features. Feature hashing needs no
vocabulary, so null and unseen values can still be scored. Identical examples are aggregated
into weighted rows, so the training set grows with the number of distinct examples rather than
the number of chats.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.evaluation import evaluate_once
from roomtally.functions.flows import flow_steps
from roomtally.functions.measures import row_count
from roomtally.rooms import chats
from roomtally.sources.scratch import materialize

log = logging.getLogger(__name__)

HASH_BUCKETS = 2**16

# L2 penalty on the summed loss. Shrinks rare-category coefficients; matters less as data grows.
REGULARIZATION = 10.0


@dataclass(frozen=True)
class RiskSpec:
    """The population, outcome and features that define a binary classifier for chats."""

    outcome_name: str
    chance_name: str
    population: Callable[[DataFrame], DataFrame]
    outcome: Callable[[], Column]
    features: Callable[[], dict[str, Column]]

    def train(
        self, rooms: DataFrame, cutoff_date: date, model_path: str
    ) -> PipelineModel:
        """Train on labelled chats that ended before ``cutoff_date`` and save the model.

        Returns the reloaded model to avoid serialising the training summary with every task.
        """
        weighted_examples = (
            self.population(rooms)
            .filter(F.col("day") < cutoff_date)
            .withColumn("outcome", evaluate_once(self.outcome()))
            .filter(F.col("outcome").isNotNull())
            .groupBy(
                self._tokens().alias("tokens"),
                F.col("outcome").cast("double").alias("label"),
            )
            .agg(row_count().alias("weight"))
        )
        # One featureless example per class keeps the estimates finite, even on empty input.
        prior = rooms.sparkSession.range(0, 2, 1, 1).select(F.array(), "id", F.lit(1))
        examples = materialize(weighted_examples.union(prior))
        total = examples.agg(F.sum("weight")).first()[0]
        hashing = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=REGULARIZATION / total,
            standardization=False,
            tol=1e-3,
        )
        Pipeline(stages=[hashing, regression]).fit(examples).write().overwrite().save(
            model_path
        )
        log.info("saved the model of %s to %s", self.chance_name, model_path)
        return PipelineModel.load(model_path)

    def predict(self, model: PipelineModel, rooms: DataFrame, since: date) -> DataFrame:
        """Score chats that ended on or after ``since``, including the actual outcome if known."""
        scoring_df = self.population(rooms).filter(F.col("day") >= since)
        return model.transform(scoring_df.withColumn("tokens", self._tokens())).select(
            "roomcode",
            "clientid",
            "ended_at",
            self.outcome().alias(self.outcome_name),
            vector_to_array(F.col("probability"))[1].alias(self.chance_name),
        )

    def _tokens(self) -> Column:
        features = self.features().items()
        return F.array(
            [F.concat_ws("=", F.lit(name), value) for name, value in features]
        )


def _features_at_menu() -> dict[str, Column]:
    return {
        **{
            name: F.col(name)
            for name in ("clientid", "recipeid", "main_menu", "chatchannel")
        },
        "device": F.col("device"),
        "recipe_menu": F.concat_ws("/", "recipeid", "main_menu"),
    }


def _features_at_end() -> dict[str, Column]:
    steps = flow_steps(F.col("recipeflow"))
    wait_sec = F.when(labels.closed_by_human(), F.col("first_response_sec"))
    return {
        **{name: F.col(name) for name in ("clientid", "main_menu", "chatchannel")},
        "closer": labels.closer_kind(),
        "agent": F.when(
            labels.closed_by_human(), F.concat_ws("/", "clientid", "closedby")
        ),
        "wait": _log2_bucket(wait_sec),
        "last_step": F.try_element_at(steps, F.lit(-1)),
        "repeated_steps": _log2_bucket(
            F.array_size(steps) - F.array_size(F.array_distinct(steps))
        ),
    }


def _log2_bucket(value: Column) -> Column:
    """Bucket a value on a log2 scale: 0, 1 to 2, 3 to 6, 7 to 14 and so on."""
    return F.floor(F.log2(value + 1)).cast("string")


LOW_RATING = RiskSpec(
    "is_low",
    "p_low",
    population=chats,
    outcome=lambda: labels.is_low(labels.rating()),
    features=_features_at_end,
)

HANDOVER = RiskSpec(
    "handed_over",
    "p_handover",
    population=lambda rooms: chats(rooms.filter(F.col("closedby").isNotNull())),
    outcome=labels.closed_by_human,
    features=_features_at_menu,
)
