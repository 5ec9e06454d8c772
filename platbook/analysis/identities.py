"""Entity resolution for owner names.

A name match alone is not enough, since different people can share a name. Two names resolve to the same owner if
they match exactly or approximately *and* share a location: a mailing address, or a parcel in any year. Parcels link
an owner across address changes, and addresses link an owner across parcels. Each connected component of the
resulting match graph is one owner.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.operators.components import connected_components
from platbook.operators.profiling import most_frequent
from platbook.operators.similarity import find_similar_pairs
from platbook.operators.sizing import lookup_join
from platbook.sources.workspace import checkpoint

MAX_TYPOS = 2
CHARS_PER_TYPO = 6
# Legal entity suffixes in company names.
LEGAL_FORMS = ("CO", "CORP", "INC", "LLC", "LLP", "LP", "LTD")

_ACCENTED = [
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
]
_UNACCENTED = [unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED]


def normalize_owner_name(owner: Column | str) -> Column:
    """Strip accents and all punctuation except ``&`` from an upper-case name."""
    unaccented = F.translate(owner, "".join(_ACCENTED) + ".'", "".join(_UNACCENTED))
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}&]+", " "))


def extract_primary_owner(name: Column) -> Column:
    """Return a normalized company name without its legal suffix, or else the first owner without a middle initial."""
    suffix_pattern = rf" (?:{'|'.join(LEGAL_FORMS)})\z"
    person_name = F.regexp_replace(
        name, r"\A(\S++ .+?)(?: \p{L})?(?: (?:&|AND|ET AL)(?: .*+)?)?\z", "$1"
    )
    return F.when(
        name.rlike(suffix_pattern), F.regexp_replace(name, suffix_pattern, "")
    ).otherwise(person_name)


def resolve_owners(records: DataFrame) -> DataFrame:
    """Return one row per parcel and owner name, with the resolved ``owner_id``.

    ``usual_name`` is the owner's most frequent spelling, ``spellings`` is the number of distinct spellings, and
    ``parcels`` is the number of parcels the owner has ever held.
    """
    tenures = checkpoint(
        records.filter("owner is not null")
        .groupBy("parcel_number", "owner")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("records"),
            # The set is bounded: at most one address per year.
            F.expr("collect_set(concat('address ', owner_address)) as addresses"),
        )
        .withColumns(
            {
                "parcel": F.expr("concat('parcel ', parcel_number)"),
                "name": normalize_owner_name("owner"),
            }
        )
        .withColumn("node", _node_key("parcel", "name"))
    )
    components = connected_components(_build_match_edges(tenures))
    owner_id = F.md5(F.coalesce("component", "node")).alias("owner_id")
    tenure_cols = ("parcel_number", "owner", "first_year", "last_year")
    resolved = checkpoint(
        lookup_join(tenures, components, ["node"]).select(
            *tenure_cols, "records", owner_id
        )
    )

    spelling_counts = resolved.groupBy("owner_id", "owner").agg(
        F.sum("records").alias("records")
    )
    name_stats = spelling_counts.groupBy("owner_id").agg(
        most_frequent("owner", "records").alias("usual_name"),
        F.count("*").alias("spellings"),
    )
    parcel_counts = resolved.groupBy("owner_id").agg(
        F.count_distinct("parcel_number").alias("parcels")
    )
    enriched = lookup_join(
        resolved, name_stats.join(parcel_counts, "owner_id"), ["owner_id"], "inner"
    )
    return enriched.select(
        *tenure_cols, "owner_id", "usual_name", "spellings", "parcels"
    )


def _node_key(location: Column | str, name: Column | str) -> Column:
    """Build a tab-delimited key from a location and a name. Cleaned text has no tabs, so keys cannot collide."""
    return F.concat_ws("\t", location, name)


def _build_match_edges(tenures: DataFrame) -> DataFrame:
    """Build edges from each tenure to its (location, name) nodes, and between similar names at the same location."""
    locations = F.array_append("addresses", F.col("parcel"))
    name_variants = F.array_distinct(
        F.array("name", extract_primary_owner(F.col("name")))
    )
    mentions = tenures.select(
        "node", locations.alias("places"), F.explode(name_variants).alias("name")
    )
    mentions = mentions.select("node", "name", F.explode("places").alias("place"))

    # Avoid false matches: companies with different numbers are distinct, and short names can be similar by chance.
    same_digits = F.regexp_replace("a", r"\P{N}+", "") == F.regexp_replace(
        "b", r"\P{N}+", ""
    )
    meets_min_length = (
        F.least(F.length("a"), F.length("b")) >= F.col("distance") * CHARS_PER_TYPO
    )
    fuzzy_matches = find_similar_pairs(mentions, "place", "name", MAX_TYPOS).filter(
        same_digits & meets_min_length
    )
    tenure_edges = mentions.select(
        F.col("node").alias("a"), _node_key("place", "name").alias("b")
    )
    return tenure_edges.union(
        fuzzy_matches.select(_node_key("place", "a"), _node_key("place", "b"))
    )
