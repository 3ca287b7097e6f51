"""Match the delivery stream against the complaint stream.

A stream-stream join would pair every delivery of a large account with all of its complaints in the
time window. Instead, each batch stores its deliveries and the first and last complaint per customer
and time slot. New rows on either side are then matched against the stored rows on the other.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lapsewatch.concurrency import run_concurrently
from lapsewatch.defaults import CUSTOMER_ID_COL
from lapsewatch.operators import events
from lapsewatch.operators.profiles import map_subscriptions_to_customers
from lapsewatch.sources import storage
from lapsewatch.sources.keyed_table import KeyedTable, keyed_copy
from lapsewatch.sources.tables import union_all
from lapsewatch.streaming.job import StreamJob

_DELIVERY_COLUMNS = ("delivery_id", "subscription_id", "delivery_date")
_BATCH_ID_COLUMN = "batch_id"


def disputed_deliveries(
    deliveries: DataFrame,
    complaints: DataFrame,
    subscriptions: DataFrame,
    path: str,
    within_hours: int = 48,
) -> StreamJob:
    """Find deliveries whose customer complained within ``within_hours``, in any arrival order."""
    spark = deliveries.sparkSession
    customer_lookup = keyed_copy(
        map_subscriptions_to_customers(subscriptions),
        f"{path}/owners",
        "subscription_id",
    )
    disputed_table = KeyedTable(spark, f"{path}/table", ["delivery_id"])
    margin_days = ceil(within_hours / 24)

    def write_batch_partition(
        df: DataFrame, table_name: str, batch_id: int
    ) -> DataFrame:
        with_batch_id = df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id))
        return storage.overwrite_partitions(
            with_batch_id, f"{path}/{table_name}", _BATCH_ID_COLUMN
        )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_deliveries = batch_df.select(*_DELIVERY_COLUMNS).dropna()
        with_customer = batch_deliveries.distinct().join(
            customer_lookup.look_up(batch_deliveries), "subscription_id"
        )
        all_deliveries, slots, (delivery_bounds, complaint_bounds) = run_concurrently(
            spark,
            lambda: write_batch_partition(with_customer, "deliveries", batch_id),
            lambda: write_batch_partition(
                events.aggregate_complaints_by_slot(batch_df, within_hours),
                "slots",
                batch_id,
            ),
            lambda: batch_df.select(
                _date_bounds("delivery_date"), _date_bounds("complaint_date")
            ).first(),
        )
        is_new = F.col(_BATCH_ID_COLUMN) == batch_id
        candidate_slots = slots.where(
            _overlaps_date_bounds("first", "last", delivery_bounds, margin_days)
        )
        in_complaint_range = _overlaps_date_bounds(
            "delivery_date", "delivery_date", complaint_bounds, margin_days
        )
        prior_deliveries = all_deliveries.where(~is_new & in_complaint_range)
        match_dfs = [
            events.disputed_deliveries(
                all_deliveries.where(is_new), candidate_slots, within_hours
            ),
            events.disputed_deliveries(
                prior_deliveries, slots.where(is_new), within_hours
            ),
        ]
        disputes = union_all(match_dfs).select(
            "delivery_id", "subscription_id", CUSTOMER_ID_COL, "delivery_date"
        )
        disputed_table.upsert(disputes.distinct())

    event_stream = union_all(
        [
            deliveries.select(*_DELIVERY_COLUMNS),
            events.select_valid_complaints(complaints),
        ]
    )
    return StreamJob(
        spark,
        event_stream.writeStream.foreachBatch(match_batch),
        path,
        disputed_table.read,
    )


def _date_bounds(timestamp_col: str) -> Column:
    return F.expr(
        f"struct(date(min({timestamp_col})) AS earliest, date(max({timestamp_col})) AS latest)"
    )


def _overlaps_date_bounds(
    start_col: str, end_col: str, bounds: Row, margin_days: int
) -> Column:
    """Build a filter for intervals overlapping a batch's padded date range. Allows file skipping."""
    lower_bound = F.date_sub(F.lit(bounds.earliest), margin_days).cast("timestamp_ntz")
    upper_bound = F.date_add(F.lit(bounds.latest), margin_days + 1).cast(
        "timestamp_ntz"
    )
    return (F.col(end_col) >= lower_bound) & (F.col(start_col) < upper_bound)
