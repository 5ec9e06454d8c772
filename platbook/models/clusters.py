"""K-means clustering of parcels by size, land value and building value."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.sizing import checkpoint_and_measure
from platbook.records.history import get_latest_records
from platbook.sources.workspace import checkpoint

FEATURE_COLUMNS = ("acreage", "homesite_val", "dwelling_val")
CELLS_PER_STDDEV = 20


def cluster(records: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Assign a ``cluster`` to each parcel whose latest record has all three features non-null and non-negative.

    Features are transformed with ``ln(1 + x)`` and standardized. The points are then binned on a fine grid, and
    k-means runs on the weighted cells, so the cost per iteration is independent of the number of parcels. Each parcel
    is assigned to the centroid nearest to its own feature vector.
    """
    is_valid = " and ".join(f"{name} >= 0" for name in FEATURE_COLUMNS)
    parcels, count, _ = checkpoint_and_measure(
        get_latest_records(records)
        .filter(is_valid)
        .select("parcel_number", *FEATURE_COLUMNS)
    )
    if count == 0:
        return parcels.withColumn("cluster", F.lit(0))
    stats = parcels.agg(
        *(
            F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in FEATURE_COLUMNS
        )
    ).first()
    scaled_features = [
        (F.log1p(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
    ]

    cell = F.array(
        *(F.floor(feature * CELLS_PER_STDDEV) for feature in scaled_features)
    )
    centroid = array_to_vector(F.array(*map(F.avg, scaled_features)))
    cells = checkpoint(
        parcels.groupBy(cell.alias("cell")).agg(
            centroid.alias("features"), F.count("*").alias("n")
        )
    )
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    kmeans = KMeans(
        k=n_clusters,
        seed=seed,
        weightCol="n",
        maxIter=100,
        tol=1e-3,
        solver="row",
        predictionCol="cluster",
    )
    points = parcels.withColumn("features", array_to_vector(F.array(*scaled_features)))
    return kmeans.fit(cells).transform(points).drop("features")
