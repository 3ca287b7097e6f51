"""Streaming jobs that clean and monitor complaints. All take streams of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL, MISSING_TOKEN
from lapsewatch.functions.aggregates import alias_expressions, sums
from lapsewatch.operators import events
from lapsewatch.operators.cleaning import clean_complaints
from lapsewatch.sources.keyed_table import KeyedTable, keyed_copy
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import union_all
from lapsewatch.streaming.job import StreamJob


def build_clean_complaints_job(complaints: DataFrame, path: str) -> StreamJob:
    """Append cleaned, deduplicated complaints to a Parquet table. The state holds only ids."""
    cleaned = clean_complaints(complaints).dropDuplicates(["complaint_id"])
    writer = cleaned.writeStream.format("parquet").option("path", f"{path}/table")
    spark = complaints.sparkSession
    reader = spark.read.schema(cleaned.schema)
    return StreamJob(spark, writer, path, lambda: reader.parquet(f"{path}/table"))


def build_daily_counts_job(
    complaints: DataFrame, customers: DataFrame, path: str, late_after_days: int = 2
) -> StreamJob:
    """Count total, unsolved and late-arriving complaints by region and complaint date.

    Each batch is pre-aggregated by customer and day before the customer lookup, so large and
    anonymous accounts do not skew the join. Its counts are then added to the stored totals. The
    table has one version per batch, which is used to skip batches that were already applied.
    """
    keys = ["complaint_day", "region"]
    table = KeyedTable(complaints.sparkSession, f"{path}/table", keys, buckets=1)
    regions = keyed_copy(
        customers.select(CUSTOMER_ID_COL, "region"), f"{path}/regions", CUSTOMER_ID_COL
    )
    count_exprs = {
        "complaint_count": "count(*)",
        "unsolved_count": f"count_if(solution_type_id = '{MISSING_TOKEN}')",
        "late_count": f"count_if(datediff(loaded_on, complaint_day) > {late_after_days})",
    }

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.version:
            return
        batch_counts = materialize(
            batch_df.groupBy(CUSTOMER_ID_COL, "complaint_day").agg(
                *alias_expressions(count_exprs)
            )
        )
        with_region = batch_counts.join(
            regions.look_up(batch_counts), CUSTOMER_ID_COL, "left"
        )
        partial_counts = [with_region.withColumn("news", F.lit(1))]
        if batch_id:
            partial_counts.append(table.read())
        totals = (
            union_all(partial_counts).groupBy(*keys).agg(*sums(*count_exprs, "news"))
        )
        table.upsert(totals.where("news > 0").drop("news"))

    dated_complaints = complaints.where("complaint_date IS NOT NULL").selectExpr(
        CUSTOMER_ID_COL,
        "date(complaint_date) AS complaint_day",
        "solution_type_id",
        "loaded_on",
    )
    return StreamJob(
        table.spark,
        dated_complaints.writeStream.foreachBatch(upsert_counts),
        path,
        table.read,
    )


def complaint_bursts(
    complaints: DataFrame, path: str, gap_hours: int = 72, min_complaints: int = 3
) -> StreamJob:
    """Detect per-customer sessions of at least ``min_complaints``, at most ``gap_hours`` apart.

    Open sessions are included, whereas Spark's session windows emit only once a watermark closes
    them. The state is one aggregate per customer and time slot, and each batch merges the slots of
    the affected customers. A late complaint can therefore merge two sessions at any time.
    """
    spark = complaints.sparkSession
    slots = KeyedTable(spark, f"{path}/slots", [CUSTOMER_ID_COL, events.SLOT])
    bursts = KeyedTable(spark, f"{path}/table", [CUSTOMER_ID_COL])

    def upsert_bursts(changed_slots: DataFrame, _: int) -> None:
        customer_slots = slots.look_up(slots.upsert(changed_slots))
        bursts.upsert(events.detect_bursts(customer_slots, gap_hours, min_complaints))

    deduplicated = events.select_valid_complaints(complaints).dropDuplicates(
        ["complaint_id"]
    )
    writer = events.aggregate_complaints_by_slot(
        deduplicated, gap_hours
    ).writeStream.outputMode("update")
    return StreamJob(spark, writer.foreachBatch(upsert_bursts), path, bursts.read)
