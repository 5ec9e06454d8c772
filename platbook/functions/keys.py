"""Expressions for parcel numbers, tax years and the page URLs built from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platbook.functions.text import extract_full_match

DEFAULT_SITE = "https://parcels.example/"
BLOCK_LENGTH = 8


def normalize_parcel_id(account_number: Column | str) -> Column:
    """Convert an account number to a parcel number by keeping only decimal digits and upper-case X."""
    return F.regexp_replace(account_number, r"[^\p{Nd}X]+", "")


def extract_block(parcel_number: Column | str) -> Column:
    """Extract the block prefix from a parcel number."""
    return F.substring(parcel_number, 1, BLOCK_LENGTH)


def parse_year(year: Column | str) -> Column:
    """Parse a year as an integer. Return null unless the trimmed text is 1-9 ASCII digits with an optional sign."""
    return extract_full_match(year, "[+-]?[0-9]{1,9}").cast("int")


def parcel_url(
    parcel: Column | str, year: Column | str, base_url: str = DEFAULT_SITE
) -> Column:
    """Build the page URL for a parcel and tax year. Neither value is URL-encoded."""
    return F.concat(
        F.lit(f"{base_url.rstrip('/')}/parcel/view/"), parcel, F.lit("/"), year
    )


def extract_url_parcel(url: Column | str) -> Column:
    """Extract the parcel number from a page URL's second-to-last segment, or null if the URL has no slash."""
    return F.try_element_at(F.split(url, "/"), F.lit(-2))


def extract_url_year(url: Column | str) -> Column:
    """Extract the year from a page URL's last segment, as a string."""
    return F.substring_index(url, "/", -1)
