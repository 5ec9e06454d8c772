"""Jobs that fit a model to the current records and score every parcel with it."""

from pyspark.sql import DataFrame, SparkSession

from platbook.models import clusters as clustering
from platbook.models import delinquency, land_use, valuation
from platbook.records.cleaning import current
from platbook.sources.tables import Tables


def predict_delinquency(
    spark: SparkSession, data_dir: str, *, first_scored_year: int = 2020
) -> DataFrame:
    """Score each parcel's tax delinquency risk per year, using only its prior years."""
    return delinquency.predict(
        current(Tables(spark, data_dir).records()), first_scored_year
    )


def estimate_assessed_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each parcel's assessed value from other parcels, to impute missing values and identify outliers."""
    return valuation.estimate_values(current(Tables(spark, data_dir).records()))


def classify_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each parcel's land use from its size and values, for use when its class is missing or unreliable."""
    tables = Tables(spark, data_dir)
    return land_use.predict_uses(current(tables.records()), tables.property_classes())


def cluster_parcels(
    spark: SparkSession, data_dir: str, *, clusters: int = 6, seed: int = 42
) -> DataFrame:
    """Cluster parcels by size, land value and building value, regardless of their assigned property class."""
    return clustering.cluster(
        current(Tables(spark, data_dir).records()), clusters, seed
    )
