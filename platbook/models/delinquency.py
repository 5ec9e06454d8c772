"""Predict tax delinquency with logistic regression on features from each parcel's prior years."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.analysis.dimensions import is_delinquent, is_forfeited
from platbook.records.history import parcel_history_window, previous_year_value
from platbook.sources.workspace import checkpoint

REGULARIZATION = 0.001


def build_risk_features() -> dict[str, Column]:
    """Build boolean features for a record using only the earlier records of the same parcel."""
    window = parcel_history_window()
    delinquency_rate = F.avg(is_delinquent().cast("int")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flags_to_lag = {
        "unpaid": is_delinquent(),
        "wholly_unpaid": is_delinquent() & F.expr("total_unpaid >= total_billed"),
        "nothing_billed": F.expr("total_billed <= 0 or tax_status = 'EXEMPT'"),
        "forfeited": is_forfeited(),
        "no_building": F.expr("dwelling_val = 0"),
        "owner_elsewhere": F.expr("owner_address != parcel_address"),
    }
    return {
        **{name: F.lag(flag).over(window) for name, flag in flags_to_lag.items()},
        "unpaid_the_time_before": F.lag(is_delinquent(), 2).over(window),
        "ever_unpaid": delinquency_rate > 0,
        "often_unpaid": delinquency_rate > 1 / 3,
    }


def predict(records: DataFrame, first_scored_year: int) -> DataFrame:
    """Train on the years before ``first_scored_year`` and predict the delinquency ``probability`` from that year on.

    Only records with a non-null ``delinquent`` label and a previous-year record for the same parcel are used.
    """
    risk_flags = build_risk_features()
    # Pack each record's boolean features into a single bitmask.
    bitmask = sum(
        F.when(flag, 1 << bit).otherwise(0)
        for bit, flag in enumerate(risk_flags.values())
    )
    derived_cols = {
        "delinquent": is_delinquent(),
        "signs": bitmask,
        "year_before": previous_year_value("year"),
    }
    examples = checkpoint(
        records.withColumns(derived_cols)
        .select("parcel_number", "year", *derived_cols)
        .dropna()
    )
    features = [
        F.getbit("signs", F.lit(bit)).cast("double") for bit in range(len(risk_flags))
    ]

    model = _fit(examples.filter(F.col("year") < first_scored_year), features)
    log_odds = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    scored = examples.filter(F.col("year") >= first_scored_year).withColumn(
        "probability", 1 / (1 + F.exp(-log_odds))
    )
    return scored.select("parcel_number", "year", "delinquent", "probability")


def _fit(examples: DataFrame, features: list[Column]) -> LogisticRegressionModel:
    """Fit on counts per feature bitmask and label, which bounds the training set size for any number of examples."""
    labeled = examples.selectExpr("signs", "double(delinquent) as label", "1d as n")
    # A pseudocount of 0.5 per label keeps the model defined when the training data is empty or has only one class.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "0", "double(id)", "0.5d"
    )
    counts = labeled.union(prior).groupBy("signs", "label").agg(F.sum("n").alias("n"))
    training = checkpoint(
        counts.sort("signs", "label").withColumn(
            "features", array_to_vector(F.array(*features))
        )
    )
    return LogisticRegression(weightCol="n", regParam=REGULARIZATION, tol=1e-4).fit(
        training
    )
