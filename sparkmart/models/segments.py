"""Cluster store-products by weekday sales pattern to plan delivery days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sparkmart.concurrency import run_together
from sparkmart.plans.stock.days import STORE_PRODUCT_KEY, drop_null_key_sales
from sparkmart.schemas import DOUBLE, INT, build_schema
from sparkmart.sources.tables import read_retail, create_local_df
from sparkmart.workspace import materialize

NUM_SEGMENTS = 3
MIN_LINES = 50

# k-means can converge to a poor local optimum, so run this many initializations and keep the lowest-cost model.
NUM_INITIALIZATIONS = 3

_WEEKDAYS = range(7)


def build_weekday_profiles(sales: DataFrame, min_lines: int) -> DataFrame:
    """Return ``line_count`` and ``profile`` for each store-product with at least ``min_lines`` sales lines.

    ``profile`` is the fraction of its sales lines on each day from Monday to Sunday.
    """
    shares = (
        F.count_if(F.weekday("trans_dt") == day) / F.count("*") for day in _WEEKDAYS
    )
    grouped_sales = drop_null_key_sales(sales).groupBy(*STORE_PRODUCT_KEY)
    profiles = grouped_sales.agg(
        F.count("*").alias("line_count"), F.array(*shares).alias("profile")
    )
    return profiles.filter(F.col("line_count") >= min_lines)


def segment_listings(
    sales: DataFrame, num_segments: int = NUM_SEGMENTS, min_lines: int = MIN_LINES
) -> DataFrame:
    """Assign each store-product a ``segment_no`` and ``centre_distance``, numbering segments by their smallest key."""
    clustered = _cluster(
        materialize(build_weekday_profiles(sales, min_lines)), num_segments
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min(F.struct(*STORE_PRODUCT_KEY)).alias("first"),
        F.array(*(F.avg(F.get("profile", day)) for day in _WEEKDAYS)),
    )
    sorted_clusters = sorted(
        cluster_stats.take(num_segments), key=lambda row: row["first"]
    )
    centroids = create_local_df(
        sales.sparkSession,
        (
            (cluster, segment_no, centroid)
            for segment_no, (cluster, _, centroid) in enumerate(
                sorted_clusters, start=1
            )
        ),
        build_schema(cluster=INT, segment_no=INT, centre=ArrayType(DOUBLE)),
    )
    distance = F.sqrt(
        sum((F.get("profile", day) - F.get("centre", day)) ** 2 for day in _WEEKDAYS)
    )
    segmented = clustered.join(centroids, "cluster")
    return segmented.select(
        *STORE_PRODUCT_KEY,
        "line_count",
        "segment_no",
        distance.alias("centre_distance")
    )


def _cluster(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add a k-means ``cluster`` column. With at most ``num_segments`` distinct profiles, each gets its own cluster."""
    distinct_profiles = profiles.groupBy("profile").agg(F.count("*").alias("weight"))
    sample_profiles = [
        row["profile"] for row in distinct_profiles.take(num_segments + 1)
    ]
    if len(sample_profiles) <= num_segments:
        profile_array = F.lit(sample_profiles).cast("array<array<double>>")
        return profiles.withColumn(
            "cluster", F.array_position(profile_array, F.col("profile")).cast("int")
        )

    # Random initialization over deduplicated profiles gives one distinct initial centroid per segment.
    features = array_to_vector(F.col("profile"))
    training_df = materialize(distinct_profiles).withColumn("features", features)
    estimators = (
        KMeans(
            k=num_segments,
            seed=seed,
            initMode="random",
            weightCol="weight",
            predictionCol="cluster",
            maxIter=300,
        )
        for seed in range(NUM_INITIALIZATIONS)
    )
    models = run_together(
        profiles.sparkSession,
        (
            lambda estimator=estimator: estimator.fit(training_df)
            for estimator in estimators
        ),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )


def demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster store-products into three segments by weekday sales pattern."""
    return segment_listings(*read_retail(spark, data_dir, "sales"))
