"""Incrementally maintain per-township counts of accepted, rejected and waiting worklist rows."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from platbook.functions.keys import parse_year

# URLs that differ only in a suffix of this length share a state key, since each key costs a Python call.
_LOT_YEAR_SUFFIX_LENGTH = len("001/2024")
# The contribution of one (url, township) pair to each count. `readable` is null until the page has been captured.
_COUNT_EXPRESSIONS = {
    "listed": "n",
    "waiting": "if({readable} is null, n, 0)",
    "accepted": "if({readable}, valid, 0)",
    "rejected": "case {readable} when true then n - valid when false then n else 0 end",
}


def count_rows_per_url(worklist: DataFrame) -> DataFrame:
    """Count worklist rows per URL and township: ``n`` in total, and ``valid`` for those with a valid year."""
    counts = F.count("*").alias("n"), F.count(parse_year("year")).alias("valid")
    return worklist.groupBy("url", "township_code").agg(*counts)


def initialize_totals(url_counts: DataFrame) -> DataFrame:
    """Return the initial township totals, before any page has been captured."""
    return _sum_by_township(_compute_count_deltas(url_counts, "boolean(null)"))


def update_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the totals by subtracting each changed URL's previous contribution and adding its new one."""
    return _sum_by_township(
        totals.union(_compute_count_deltas(changes, "readable")).union(
            _compute_count_deltas(changes, "was_readable", "-")
        )
    )


def track_verdict_updates(verdicts: DataFrame) -> DataFrame:
    """Emit each URL's latest verdict whenever a newer one arrives, with the previous value as ``was_readable``."""
    verdict_ddl = "url string, micros bigint, capture_id bigint, readable boolean"
    output_schema = StructType.fromDDL(f"{verdict_ddl}, was_readable boolean")

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = {
            stored[0]: tuple(stored)
            for stored in (state.get[0] if state.exists else ())
        }
        updates = {}
        for pdf in batches:
            for verdict in zip(*(pdf[name] for name in output_schema.names[:-1])):
                if verdict > updates.get(verdict[0], previous.get(verdict[0], ())):
                    updates[verdict[0]] = verdict
        if updates:
            state.update((list((previous | updates).values()),))
            rows = [
                (*verdict, previous[url][-1] if url in previous else None)
                for url, verdict in updates.items()
            ]
            yield pd.DataFrame(rows, columns=output_schema.names)

    state_key_expr = f"left(url, length(url) - {_LOT_YEAR_SUFFIX_LENGTH}) as block"
    keyed_verdicts = verdicts.selectExpr(
        state_key_expr,
        "url",
        "unix_micros(fetched_at) as micros",
        "capture_id",
        "readable",
    )
    changes = keyed_verdicts.groupBy("block").applyInPandasWithState(
        update_state,
        output_schema,
        f"standing array<struct<{verdict_ddl}>>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes.withColumn("fetched_at", F.timestamp_micros("micros"))


def _compute_count_deltas(
    url_counts: DataFrame, readable_expr: str, sign: str = "+"
) -> DataFrame:
    delta_exprs = (
        f"{sign}({template.format(readable=readable_expr)}) as {name}"
        for name, template in _COUNT_EXPRESSIONS.items()
    )
    return url_counts.selectExpr("township_code", *delta_exprs)


def _sum_by_township(counts: DataFrame) -> DataFrame:
    return counts.groupBy("township_code").agg(
        *(F.sum(name).alias(name) for name in _COUNT_EXPRESSIONS)
    )
