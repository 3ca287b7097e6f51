"""Shared column names, dates and sentinel values. Every date can be overridden per call."""

from datetime import date

CUSTOMER_ID_COL = "customer_id"
LABEL_COL = "churned"
PROBABILITY_COL = "probability"
PREDICTION_COL = "prediction"

# The source system's missing-value marker, and the category code it maps to.
MISSING_TOKEN = "NA"
UNKNOWN_CODE = 0

# Snapshot dates for modelling: each snapshot is labelled with churn status on the next date listed.
TRAIN_DATE = date(2018, 2, 2)
VALIDATION_DATE = date(2018, 8, 2)
EXTRACT_DATE = date(2019, 2, 2)
HORIZON_MONTHS = 6
SPLITS = {"train": TRAIN_DATE, "validation": VALIDATION_DATE}

SEED = 7

# Broadcasting a million rows with a few numeric columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
