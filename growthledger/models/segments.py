"""Behavioral segmentation of buyers with k-means clustering."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log1p, struct

from growthledger.buyers.targeting import buyer_profiles, with_coupon_counts
from growthledger.models.linear import predict, save_model
from growthledger.storage.folders import materialize

SEGMENT_FEATURES = ("recency_days", "frequency", "monetary", "coupons_used")


def segment_buyers(
    orders: DataFrame,
    issued: DataFrame,
    as_of: date,
    model_path: str,
    num_segments: int = 5,
) -> DataFrame:
    """Return each buyer's SEGMENT_FEATURES and k-means `segment`, saving the scaler and centroids to `model_path`.

    The features are heavy-tailed, so they are log-transformed and standardized before clustering. With
    fewer than two distinct feature vectors, all buyers get segment 0 and no model is saved.
    """
    buyers = materialize(
        with_coupon_counts(buyer_profiles(orders, as_of), issued)
        .withColumn("monetary", greatest("monetary", lit(0)))
        .select("user_identifier", *SEGMENT_FEATURES)
    )
    features = struct(*SEGMENT_FEATURES)
    if not buyers.agg(F.min(features) != F.max(features)).first()[0]:
        return buyers.withColumn("segment", lit(0))
    log_features = {f"log_{feature}": log1p(feature) for feature in SEGMENT_FEATURES}
    features_df = buyers.withColumns(log_features)
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="logarithms"),
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=1),
    ]
    save_model(Pipeline(stages=stages).fit(features_df), model_path)
    return predict(features_df, model_path).select(*buyers.columns, "segment")
