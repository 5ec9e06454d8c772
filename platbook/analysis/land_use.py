"""Land use summaries, transitions and projections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.analysis.dimensions import (
    UNKNOWN_USE,
    parcel_aggregates,
    is_delinquent,
    share_within,
    township,
    with_land_use,
)
from platbook.functions.keys import extract_block
from platbook.functions.numbers import safe_divide, total
from platbook.records.history import parcel_history_window, previous_year_value


def summarize_land_use(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Aggregate parcels, acres and assessed value by land use, with shares within each township and year."""
    classified = with_land_use(records, classes).fillna(UNKNOWN_USE, "land_use")
    shares = {
        "parcel_share": share_within("parcels", "township", "year"),
        "acre_share": share_within("acres", "township", "year"),
    }
    return (
        classified.groupBy(township(), "year", "land_use")
        .agg(*parcel_aggregates())
        .withColumns(shares)
    )


def count_transitions(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Count parcels for each year-over-year land use transition, per year."""
    classified = with_land_use(records, classes).fillna(UNKNOWN_USE, "land_use")
    with_previous = classified.withColumn(
        "from_use", previous_year_value("land_use")
    ).filter("from_use is not null")
    transitions = with_previous.groupBy(
        "year", "from_use", F.col("land_use").alias("to_use")
    )
    counts = transitions.agg(
        F.count("*").alias("parcels"), total("acreage").alias("acres")
    )
    return counts.withColumn("share", share_within("parcels", "year", "from_use"))


def compute_block_vacancy(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Count vacant and delinquent parcels per block and year, with the year-over-year change in vacant parcels."""
    blocks = (
        with_land_use(records, classes)
        .groupBy(extract_block("parcel_number").alias("block"), "year")
        .agg(
            F.count("*").alias("parcels"),
            F.count_if(F.col("land_use") == "vacant").alias("vacant"),
            F.count_if(is_delinquent()).alias("delinquent"),
        )
    )
    change = F.col("vacant") - previous_year_value(
        "vacant", Window.partitionBy("block").orderBy("year")
    )
    return blocks.withColumns(
        {"vacancy_rate": safe_divide("vacant", "parcels"), "vacant_change": change}
    )


def project_land_use(records: DataFrame, classes: DataFrame, steps: int) -> DataFrame:
    """Project parcel counts per township and land use with a Markov chain, from now (step 0) to ``steps`` years ahead.

    A single pass over the records counts the transitions and the current distribution. Each township has at most one
    count per pair of land uses in the lookup table, so its transition matrix is small enough to apply within one row.
    """
    classified = with_land_use(records, classes).dropna(subset=["township", "land_use"])
    is_latest = F.lead("year").over(parcel_history_window()).isNull()
    counts = (
        classified.withColumns(
            {"from_use": previous_year_value("land_use"), "is_latest": is_latest}
        )
        .groupBy("township", "from_use", "land_use")
        .agg(
            F.count("from_use").alias("pairs"), F.count_if("is_latest").alias("present")
        )
    )
    cells = F.sort_array(
        F.collect_list(F.struct("from_use", "land_use", "pairs", "present"))
    )
    land_uses = classes.agg(F.sort_array(F.collect_set("land_use"))).scalar()
    chains = counts.groupBy("township").agg(
        cells.alias("cells"), F.sum("present").alias("parcels")
    )
    chains = chains.filter("parcels > 0").withColumn("uses", land_uses)
    initial_distribution = F.transform(
        "uses",
        lambda use: _sum_cells_where("present", lambda cell: cell["land_use"] == use),
    )
    transition_matrix = F.transform(
        "uses",
        lambda to_use: F.transform(
            "uses", lambda from_use: _transition_rate(from_use, to_use)
        ),
    )
    distributions = F.aggregate(
        F.array_repeat(F.lit(0), steps),
        F.array("mix").cast("array<array<double>>"),
        lambda acc, _: F.array_append(acc, _next_distribution(F.element_at(acc, -1))),
    )
    return (
        chains.select(
            "township",
            "uses",
            initial_distribution.alias("mix"),
            transition_matrix.alias("inflow"),
        )
        .select(
            "township", "uses", F.posexplode(distributions).alias("step", "amounts")
        )
        .selectExpr(
            "township",
            "step",
            "inline(arrays_zip(uses, amounts)) as (land_use, expected_parcels)",
        )
    )


def panel(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Build a parcel-year panel from each parcel's first record to its last, forward-filling missing years.

    ``use_since`` is the year the parcel's current land use began, and ``previous_use`` is the land use before that.
    """
    parcel_window = Window.partitionBy("parcel_number").orderBy("year")
    previous_use = F.lag("land_use").over(parcel_window)
    change = F.struct(
        F.col("year").alias("use_since"), previous_use.alias("previous_use")
    )
    fill_cols = ("township", "owner", "property_class", "acreage", "dept_rev_val")
    return (
        with_land_use(records, classes)
        .fillna(UNKNOWN_USE, "land_use")
        .withColumn(
            "change", F.when(~previous_use.eqNullSafe(F.col("land_use")), change)
        )
        .withColumn("change", F.last("change", ignorenulls=True).over(parcel_window))
        .withColumn("until", F.coalesce(F.lead("year").over(parcel_window) - 1, "year"))
        .withColumnRenamed("year", "source_year")
        .withColumn("year", F.explode(F.sequence("source_year", "until")))
        .withColumn(
            "total_unpaid", F.expr("if(year = source_year, total_unpaid, null)")
        )
        .select(
            "parcel_number",
            "year",
            "source_year",
            *fill_cols,
            "total_unpaid",
            "land_use",
            "change.*",
        )
    )


def find_vacant_assemblies(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Find runs of consecutive vacant lots per block and year, with their size, owner count and unpaid tax."""
    vacant = with_land_use(records, classes).filter(
        r"land_use = 'vacant' and parcel_number rlike r'\A[0-9]{11}X?\z'"
    )
    lots = vacant.withColumns(
        {
            "block": extract_block("parcel_number"),
            "lot": F.expr("int(substr(parcel_number, 9, 3))"),
        }
    )
    # Gaps and islands: lot number minus rank is constant within a run. A block has at most 1,000 lots.
    island_id = F.col("lot") - F.dense_rank().over(
        Window.partitionBy("year", "block").orderBy("lot")
    )
    parcel_count, *sums = parcel_aggregates()
    return (
        lots.withColumn("stretch", island_id)
        .groupBy("year", "block", "stretch")
        .agg(
            F.min("lot").alias("first_lot"),
            F.max("lot").alias("last_lot"),
            parcel_count,
            F.count_distinct("owner").alias("owners"),
            *sums,
            total(F.when(is_delinquent(), F.col("total_unpaid"))).alias("unpaid"),
        )
        .drop("stretch")
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def _sum_cells_where(count_field: str, predicate) -> Column:
    return _array_sum(F.filter("cells", predicate)[count_field])


def _transition_rate(from_use: Column, to_use: Column) -> Column:
    """Return the transition probability between two land uses. A use with no observed transitions is absorbing."""
    outgoing_count = _sum_cells_where(
        "pairs", lambda cell: cell["from_use"] == from_use
    )
    transition_count = _sum_cells_where(
        "pairs",
        lambda cell: (cell["from_use"] == from_use) & (cell["land_use"] == to_use),
    )
    return F.coalesce(
        F.try_divide(transition_count, outgoing_count),
        (from_use == to_use).cast("double"),
    )


def _next_distribution(distribution: Column) -> Column:
    return F.transform(
        "inflow",
        lambda rates: _array_sum(
            F.zip_with(distribution, rates, lambda amount, rate: amount * rate)
        ),
    )
