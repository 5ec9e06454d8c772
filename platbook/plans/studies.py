"""Jobs that analyze land use, taxes, assessments and ownership in the current records."""

from pyspark.sql import DataFrame, SparkSession

from platbook.analysis import assessments, identities, land_use, ownership, taxes
from platbook.records.cleaning import current
from platbook.sources.tables import Tables


def land_use_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate parcel count, acreage and assessed value by land use, with shares per township and year."""
    tables = Tables(spark, data_dir)
    return land_use.summarize_land_use(
        current(tables.records()), tables.property_classes()
    )


def land_use_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels per year-over-year land use transition, including those whose use is unchanged."""
    tables = Tables(spark, data_dir)
    return land_use.count_transitions(
        current(tables.records()), tables.property_classes()
    )


def land_use_projection(
    spark: SparkSession, data_dir: str, *, steps: int = 10
) -> DataFrame:
    """Project each township's land use distribution by year, assuming historical transition rates continue."""
    tables = Tables(spark, data_dir)
    return land_use.project_land_use(
        current(tables.records()), tables.property_classes(), steps
    )


def block_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize vacancy and tax delinquency per block and year."""
    tables = Tables(spark, data_dir)
    return land_use.compute_block_vacancy(
        current(tables.records()), tables.property_classes()
    )


def vacant_lot_assemblies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of adjacent vacant lots that could form one site, with their owners and unpaid tax."""
    tables = Tables(spark, data_dir)
    return land_use.find_vacant_assemblies(
        current(tables.records()), tables.property_classes()
    )


def tax_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the tax base and billed and unpaid amounts by township and year, with subtotals and a grand total."""
    return taxes.build_tax_rollup(current(Tables(spark, data_dir).records()))


def delinquency_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each parcel's streaks of consecutive delinquent years, with the unpaid amount and outcome."""
    return taxes.find_delinquency_streaks(current(Tables(spark, data_dir).records()))


def delinquency_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cohorts by first delinquent year, and count delinquent, vacant and forfeited parcels in each later year."""
    tables = Tables(spark, data_dir)
    return taxes.build_delinquency_cohorts(
        current(tables.records()), tables.property_classes()
    )


def tax_sale_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each tax sale to redemption or forfeiture, with the years elapsed and whether the owner changed."""
    return taxes.get_sale_outcomes(current(Tables(spark, data_dir).records()))


def assessment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an assessed value index per township from the yearly growth of parcels whose class is unchanged."""
    return assessments.compute_growth_index(current(Tables(spark, data_dir).records()))


def assessment_outliers(
    spark: SparkSession, data_dir: str, *, min_peers: int = 5, fence: int = 3
) -> DataFrame:
    """Flag assessed values that are outliers among comparable parcels and are likely errors."""
    return assessments.find_outliers(
        current(Tables(spark, data_dir).records()), min_peers, fence
    )


def parcel_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each parcel, with its total unpaid tax across all years."""
    return ownership.build_snapshot(current(Tables(spark, data_dir).records()))


def ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each parcel's yearly records into ownership periods, each with the previous owner."""
    return ownership.find_ownership_periods(current(Tables(spark, data_dir).records()))


def top_owners(spark: SparkSession, data_dir: str, *, owners: int = 10) -> DataFrame:
    """Rank the largest parcel owners per township and year, with their holdings, value and share."""
    return ownership.top_owners(current(Tables(spark, data_dir).records()), owners)


def absentee_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare owner-occupied and absentee-owned homes per township and year."""
    tables = Tables(spark, data_dir)
    return ownership.summarize_absentee_ownership(
        current(tables.records()), tables.property_classes()
    )


def similar_owner_names(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Find likely misspellings: pairs of near-duplicate owner names that have shared a mailing address."""
    return ownership.find_similar_names(
        current(Tables(spark, data_dir).records()), max_distance
    )


def owner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find portfolios held under multiple names by linking owners transitively through shared mailing addresses."""
    return ownership.find_owner_networks(current(Tables(spark, data_dir).records()))


def resolve_owner_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name on each parcel to an owner identity, handling typos, joint names and address changes."""
    return identities.resolve_owners(current(Tables(spark, data_dir).records()))
