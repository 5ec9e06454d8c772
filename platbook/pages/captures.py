"""Deduplication and filtering of page captures. A page's current capture is its latest, even if that fetch failed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.bloom import build_bloom_filter
from platbook.operators.ordering import get_latest_per_key
from platbook.operators.sizing import lookup_join

CAPTURE_ORDER = ("fetched_at", "capture_id")

# Maximum number of 8-byte URL hashes that can safely be broadcast.
BROADCAST_URLS = 4_000_000
# Shuffling a page costs just over a third as much as parsing its HTML, and also uses disk space.
SHUFFLE_FRACTION_THRESHOLD = 0.25


def get_latest_per_url(captures: DataFrame) -> DataFrame:
    """Return the latest capture per URL, keeping all columns. Deduplicates within each task before the shuffle."""
    return get_latest_per_key(captures, ["url"], CAPTURE_ORDER)


def prefilter_by_url(pages: DataFrame, target_urls: DataFrame) -> DataFrame:
    """Drop captures whose URL is not in ``target_urls``, when that is cheaper than parsing them.

    The filter applies if the URLs or their Bloom filter can be broadcast, or if it is selective enough to justify
    shuffling all the HTML. Otherwise all pages are returned. This is only an optimization: regardless of input size,
    the caller must still join to the target URLs.
    """
    url_count = target_urls.count()
    if url_count <= BROADCAST_URLS:
        url_hashes = F.broadcast(
            target_urls.select(F.xxhash64("url").alias("url_hash"))
        )
        return pages.join(
            url_hashes, F.xxhash64("url") == F.col("url_hash"), "left_semi"
        )
    if bloom_filter := build_bloom_filter(target_urls, ["url"], url_count):
        return bloom_filter.possible(pages)
    if not pages.isStreaming and url_count < SHUFFLE_FRACTION_THRESHOLD * pages.count():
        return lookup_join(
            pages, target_urls.select("url").distinct(), ["url"], "left_semi"
        )
    return pages


def compact_captures(pages: DataFrame) -> DataFrame:
    """Return the latest capture per URL with its HTML, the distinct capture count and the first fetch time."""
    history = pages.groupBy("url").agg(
        F.count_distinct("capture_id").alias("captures"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return (
        get_latest_per_url(pages)
        .withColumn("html_bytes", F.octet_length("html").cast("bigint"))
        .join(history, "url")
    )


def compute_coverage(worklist: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each worklist or page store URL as ``fetched``, ``failed``, ``never_fetched`` or ``unlisted``."""
    listing_counts = worklist.groupBy("url").agg(F.count("*").alias("times_listed"))
    fetch_succeeded = "coalesce(http_status = 200 and html != '', false) as answered"
    capture_stats = (
        pages.selectExpr("url", *CAPTURE_ORDER, fetch_succeeded)
        .distinct()
        .groupBy("url")
        .agg(
            F.count("*").alias("captures"),
            F.max(F.struct(*CAPTURE_ORDER, "answered")).alias("last"),
        )
    )
    status = (
        F.when(F.isnull("times_listed"), "unlisted")
        .when(F.isnull("captures"), "never_fetched")
        .when(F.col("last.answered"), "fetched")
        .otherwise("failed")
    )
    return listing_counts.join(capture_stats, "url", "full").select(
        "url",
        F.zeroifnull("times_listed").alias("times_listed"),
        F.zeroifnull("captures").alias("captures"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        status.alias("status"),
    )
