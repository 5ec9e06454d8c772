"""Parcel ownership history, top owners, absentee ownership and owner networks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.analysis.dimensions import (
    parcel_aggregates,
    is_delinquent,
    share_within,
    township,
    with_land_use,
)
from platbook.functions.numbers import safe_divide, total
from platbook.operators.components import connected_components, build_star_edges
from platbook.operators.similarity import find_similar_pairs
from platbook.operators.sizing import lookup_join, checkpoint_and_measure
from platbook.records.history import parcel_history_window
from platbook.sources.workspace import checkpoint

LAST_KNOWN_FIELDS = (
    "parcel_address",
    "owner",
    "township",
    "property_class",
    "acreage",
    "dept_rev_val",
)


def build_snapshot(records: DataFrame) -> DataFrame:
    """Return one row per parcel with the latest non-null value of each field and the total unpaid tax."""
    return records.groupBy("parcel_number").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").cast("int").alias("years_recorded"),
        *(
            F.expr(f"max_by({name}, if({name} is null, null, year)) as {name}")
            for name in LAST_KNOWN_FIELDS
        ),
        total(F.when(is_delinquent(), F.col("total_unpaid"))).alias("unpaid_all_years"),
    )


def find_ownership_periods(records: DataFrame) -> DataFrame:
    """Find each parcel's periods of continuous ownership. Missing years and null owners do not end a period."""
    with_previous = records.filter("owner is not null").withColumn(
        "before", F.lag("owner").over(parcel_history_window())
    )
    owner_changed = F.expr("before is distinct from owner")
    numbered = with_previous.withColumns(
        {
            "spell_no": F.count_if(owner_changed)
            .over(parcel_history_window())
            .cast("int"),
            "is_latest": F.lead("year").over(parcel_history_window()).isNull(),
        }
    )
    return numbered.groupBy("parcel_number", "spell_no", "owner").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").cast("int").alias("years_recorded"),
        F.min_by("before", "year").alias("previous_owner"),
        F.bool_or("is_latest").alias("is_current"),
    )


def top_owners(records: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` owners by parcel count per township and year, breaking ties by ascending name."""
    group_cols = ["township", "year"]
    owned = records.filter("owner is not null").withColumn("township", township())
    # Compute the township total in the same aggregation as its owners. With the highest count and a null owner, the
    # total row ranks first, so it survives the top-N limit that each task applies before the shuffle.
    holdings = owned.groupingSets(
        [[*group_cols, "owner"], group_cols], *group_cols, "owner"
    ).agg(*parcel_aggregates())
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("parcels"), F.asc_nulls_first("owner")
    )
    top_rows = holdings.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n + 1
    )
    shares = top_rows.withColumn(
        "parcel_share", safe_divide("parcels", F.first("parcels").over(rank_window))
    ).filter("place > 1")
    return shares.selectExpr(
        *group_cols, "place - 1 as owner_rank", *holdings.columns[2:], "parcel_share"
    )


def summarize_absentee_ownership(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Summarize residential parcels per township and year by whether the mailing and parcel addresses match."""
    is_resident = F.col("parcel_address") == F.col("owner_address")
    tenure = (
        F.when(is_resident, "resident")
        .when(~is_resident, "absentee")
        .otherwise("unknown")
    )
    counts = (
        with_land_use(records, classes)
        .filter("land_use = 'residential'")
        .groupBy(township(), "year", tenure.alias("tenure"))
        .agg(
            F.count("*").alias("parcels"),
            F.count_distinct("owner").alias("owners"),
            F.count_if(is_delinquent()).alias("delinquent"),
        )
    )
    share = share_within("parcels", "township", "year").alias("share")
    return counts.select(
        "township", "year", "tenure", "parcels", share, "owners", "delinquent"
    )


def find_similar_names(records: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs of owner names that share a mailing address and have an edit distance of at most ``max_distance``."""
    pairs = find_similar_pairs(records, "owner_address", "owner", max_distance)
    grouped = pairs.groupBy(
        F.col("a").alias("owner_a"), F.col("b").alias("owner_b"), "distance"
    )
    return grouped.agg(F.count("*").alias("shared_addresses"))


def find_owner_networks(records: DataFrame) -> DataFrame:
    """Assign each owner to a network connected by shared mailing addresses, with its owner and parcel counts.

    A mailing address equal to the parcel address is ignored, since successive owners of a home all receive mail there.
    """
    mailing_address = F.expr("nullif(owner_address, parcel_address) as mailbox")
    holdings = checkpoint(
        records.filter("owner is not null")
        .select("owner", "parcel_number", mailing_address)
        .distinct()
    )
    components = checkpoint_and_measure(
        connected_components(build_star_edges(holdings, "mailbox", "owner")).toDF(
            "owner", "network"
        )
    )

    def with_network(df: DataFrame) -> DataFrame:
        return lookup_join(df, components, ["owner"]).withColumn(
            "network", F.coalesce("network", "owner")
        )

    members = checkpoint(with_network(holdings.select("owner").distinct()))
    owner_counts = members.groupBy("network").agg(F.count("*").alias("network_owners"))
    parcel_counts = (
        with_network(holdings)
        .groupBy("network")
        .agg(F.count_distinct("parcel_number").alias("network_parcels"))
    )
    with_counts = lookup_join(
        members, owner_counts.join(parcel_counts, "network"), ["network"], "inner"
    )
    return with_counts.select("owner", "network", "network_owners", "network_parcels")
