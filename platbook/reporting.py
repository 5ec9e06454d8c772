"""User-facing job output, written to the ``platbook`` logger at INFO level."""

import logging

import pandas as pd
from pyspark.sql import DataFrame

log = logging.getLogger("platbook")


def format_table(df: DataFrame, max_rows: int) -> str:
    """Format the first ``max_rows`` rows of a DataFrame as a plain-text table."""
    return pd.DataFrame(df.take(max_rows), columns=df.columns, dtype=object).to_string(
        index=False, max_colwidth=40
    )


def log_table(title: str, df: DataFrame, max_rows: int = 50) -> None:
    """Log a small DataFrame, such as a preview or column summary, under a title."""
    log.info("%s\n%s", title, format_table(df, max_rows))
