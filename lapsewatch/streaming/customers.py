"""Streaming jobs that maintain tables with one row per customer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL, PROBABILITY_COL
from lapsewatch.functions.temporal import inactivity_flags
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.operators import profiles
from lapsewatch.operators.cleaning import clean_complaints
from lapsewatch.operators.missing import fill_null_numeric
from lapsewatch.sources.keyed_table import keyed_copy
from lapsewatch.sources.storage import materialize
from lapsewatch.streaming.job import StreamJob, build_upsert_job


def complaint_profiles(complaints: DataFrame, path: str) -> StreamJob:
    """Maintain each customer's 28 complaint features from a stream of raw complaints."""
    return build_upsert_job(
        profiles.build_complaint_profile(clean_complaints(complaints)),
        path,
        CUSTOMER_ID_COL,
    )


def subscription_status(subscriptions: DataFrame, today: date, path: str) -> StreamJob:
    """Maintain each customer's counts, date range and inactivity flags from raw subscriptions."""
    features = ("subscription_count", "unpaid_count", "first_start", "last_end")
    flags = inactivity_flags(F.col("last_end"), F.lit(today))
    status = profiles.build_subscription_profile(subscriptions, *features).withColumns(
        flags
    )
    return build_upsert_job(status, path, CUSTOMER_ID_COL)


def build_churn_scoring_job(
    complaints: DataFrame,
    accounts: DataFrame,
    model: ChurnModel,
    as_of: date,
    path: str,
) -> StreamJob:
    """Maintain churn scores from raw complaints for customers who complained up to ``as_of``.

    ``accounts`` has one row per customer with the static features that complaints do not affect. It
    is written once as a keyed table, and each batch looks up and scores only the changed customers.
    """
    static_features = [
        name
        for name in model.layout.features
        if name not in profiles.COMPLAINT_FEATURES
    ]
    account_table = keyed_copy(
        accounts.select(CUSTOMER_ID_COL, *static_features),
        f"{path}/accounts",
        CUSTOMER_ID_COL,
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        batch_df = materialize(batch_df)
        features = fill_null_numeric(
            batch_df.join(account_table.look_up(batch_df), CUSTOMER_ID_COL, "left")
        )
        return model.score(features).select(
            CUSTOMER_ID_COL, "complaint_count", PROBABILITY_COL
        )

    profile = profiles.build_complaint_profile(clean_complaints(complaints), as_of)
    return build_upsert_job(profile, path, CUSTOMER_ID_COL, score_batch)
