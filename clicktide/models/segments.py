"""Behavioural user segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, log1p

from clicktide.functions.measures import all_not_null, stage_counts
from clicktide.schema import STAGES
from clicktide.workspace import materialize


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Count each user's events per stage and assign a k-means ``segment`` on ``ln(1 + count)``.

    Many users have the same four counts, so the model is fitted to the distinct feature vectors,
    weighted by user count. This solves the same problem on far fewer rows.
    """
    valid_events = events.filter(all_not_null("user_id"))
    users = materialize(valid_events.groupBy("user_id").agg(*stage_counts()))
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    features = array_to_vector(array(*(log1p(stage) for stage in STAGES)))
    k_means = KMeans(
        k=num_segments,
        featuresCol="point",
        weightCol="count",
        predictionCol="segment",
        # The block solver fails when there are fewer distinct points than segments.
        solver="row",
        maxIter=100,
        tol=1e-3,
        seed=seed,
    )
    model = k_means.fit(users.groupBy(*STAGES).count().withColumn("point", features))
    return model.transform(users.withColumn("point", features)).drop("point")
