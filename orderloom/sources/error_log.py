"""The error log table that jobs append to, kept in the same store as their output."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import local_now, timestamp_literal

ERROR_LOG = "error_log"
MESSAGE_WIDTH = 4000


def build_error_entries(
    df: DataFrame, id_column: str, reason: Column, message: Column, now: datetime
) -> DataFrame:
    """Build one log entry per failed row, with its ``id_column``, reason, truncated message and local timestamp."""
    return df.select(
        id_column,
        reason.alias("reason"),
        F.substring(message, 1, MESSAGE_WIDTH).alias("message"),
        timestamp_literal(local_now(now)).alias("logged_at"),
    ).hint("rebalance")
