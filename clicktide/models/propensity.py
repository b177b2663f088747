"""Purchase propensity model that scores a session at its first view.

The model is a logistic regression. Its features are the historical cart and purchase rates of the
view's user, item and category, the price, and the discount from the item's average price.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    lit,
    log,
    struct,
    tanh,
    try_divide,
    when,
)

from clicktide.functions.measures import (
    all_not_null,
    is_stage,
    nulls_last_sort_key,
    zero_if_null,
)
from clicktide.functions.time import timestamp_literal
from clicktide.models.holdout import before
from clicktide.operators.skew import Lookup
from clicktide.schema import ADD_TO_CART, PURCHASE, VIEW
from clicktide.session import run_concurrently

_ENTITY_COLUMNS = ("user_id", "item_id", "category")
_OUTCOMES = {"carted": ADD_TO_CART, "purchased": PURCHASE}

# Number of pseudo-sessions used to smooth each rate towards the overall rate.
_SMOOTHING = 10.0


def viewed_sessions(events: DataFrame) -> DataFrame:
    """Return the first view and first cart and purchase times of each session with a view."""
    view_columns = ("event_time", *_ENTITY_COLUMNS, "price_usd")
    sessions = (
        events.filter(all_not_null("session_id", "event_time"))
        .filter(col("interaction_type").isin(VIEW, *_OUTCOMES.values()))
        .groupBy("session_id")
        .agg(
            F.min(when(is_stage(VIEW), nulls_last_sort_key(*view_columns))).alias(
                "view"
            ),
            *(
                F.min(when(is_stage(stage), col("event_time"))).alias(f"{outcome}_at")
                for outcome, stage in _OUTCOMES.items()
            ),
        )
    )
    first_view = {name: col("view")[name] for name in view_columns}
    return sessions.filter(all_not_null("view")).withColumns(first_view).drop("view")


def _sessions_as_of(sessions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a snapshot of ``viewed_sessions`` as of ``cutoff``, with boolean outcome columns."""
    for outcome in _OUTCOMES:
        occurred = coalesce(
            col(f"{outcome}_at") < timestamp_literal(cutoff), lit(False)
        )
        sessions = sessions.withColumn(outcome, occurred).drop(f"{outcome}_at")
    return before(sessions, cutoff)


def _session_counters() -> dict[str, Column]:
    """Return one session's contribution to the user, item and category aggregates."""
    return {
        "sessions": lit(1),
        **{outcome: col(outcome).cast("int") for outcome in _OUTCOMES},
        "priced": _log_price().isNotNull().cast("int"),
        "log_prices": zero_if_null(_log_price()),
    }


def _log_price() -> Column:
    return log("price_usd")


def _logit(rate: Column) -> Column:
    return log(rate / (1 - rate))


@dataclass(frozen=True)
class _Records:
    """Aggregates of the training sessions: overall, and per user, item and category."""

    overall: Row
    tables: dict[str, DataFrame]

    @staticmethod
    def save(sessions: DataFrame, path: str) -> None:
        sums = [
            zero_if_null(F.sum(value)).alias(name)
            for name, value in _session_counters().items()
        ]
        tables = {"overall": sessions.agg(*sums)}
        for entity in _ENTITY_COLUMNS:
            grouped = sessions.filter(all_not_null(entity)).groupBy(entity)
            tables[entity] = grouped.agg(struct(*sums).alias(f"{entity}_record"))
        writes = [
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()
        ]
        run_concurrently(sessions.sparkSession, writes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "_Records":
        tables = {
            entity: spark.read.parquet(f"{path}/{entity}") for entity in _ENTITY_COLUMNS
        }
        return cls(spark.read.parquet(f"{path}/overall").first(), tables)

    def with_features(self, sessions: DataFrame, are_in_records: bool) -> DataFrame:
        """Add ``features``. Training sessions use leave-one-out rates to avoid target leakage."""
        joined = sessions
        for entity, table in self.tables.items():
            joined = Lookup.measure(sessions, table, [entity]).join(joined, table)
        own_counters = (
            _session_counters()
            if are_in_records
            else dict.fromkeys(_session_counters(), 0)
        )

        def leave_one_out(entity: str, counter: str) -> Column:
            return zero_if_null(
                col(f"{entity}_record.{counter}") - own_counters[counter]
            )

        features = []
        for outcome in _OUTCOMES:
            prior = (
                _SMOOTHING * (self.overall[outcome] + 1) / (self.overall.sessions + 2)
            )
            for entity in _ENTITY_COLUMNS:
                smoothed_count = leave_one_out(entity, "sessions") + _SMOOTHING
                features.append(
                    _logit((leave_one_out(entity, outcome) + prior) / smoothed_count)
                )
        mean_log_price = self.overall.log_prices / max(self.overall.priced, 1)
        item_mean_log_price = try_divide(
            leave_one_out("item_id", "log_prices"), leave_one_out("item_id", "priced")
        )
        features.append(zero_if_null(_log_price() - mean_log_price))
        features.append(tanh(zero_if_null(item_mean_log_price - _log_price())))
        return joined.select(*sessions.columns, array(*features).alias("features"))


def train_propensity(sessions: DataFrame, cutoff: datetime, path: str) -> None:
    """Train the model on ``viewed_sessions`` before ``cutoff`` and save it to a new ``path``.

    ``sessions`` is read several times, so materialize it first.
    """
    spark = sessions.sparkSession
    history = _sessions_as_of(sessions, cutoff)
    _Records.save(history, path)
    examples = _Records.load(spark, path).with_features(history, are_in_records=True)
    examples = examples.selectExpr(
        "features", "double(purchased) as label", "1D as weight"
    )

    # Add one dummy example per class so the fit is defined even if the history lacks a class.
    zero_features = array_repeat(lit(0.0), len(_ENTITY_COLUMNS) * len(_OUTCOMES) + 2)
    dummy_examples = spark.range(2, numPartitions=1).select(
        zero_features, col("id").cast("double"), lit(1e-6)
    )
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    training_data = examples.union(dummy_examples).withColumn(
        "features", array_to_vector("features")
    )
    regression.fit(training_data).save(f"{path}/regression")


def score_sessions(sessions: DataFrame, path: str) -> DataFrame:
    """Add each session's purchase probability as ``score``, using the model saved in ``path``.

    Reads only the first view's user, item, category and price. Unseen entities get overall rates.
    """
    aggregates = _Records.load(sessions.sparkSession, path)
    featurized = aggregates.with_features(sessions, are_in_records=False)
    model = LogisticRegressionModel.load(f"{path}/regression")
    scored = model.transform(
        featurized.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        *sessions.columns, vector_to_array("probability")[1].alias("score")
    )
