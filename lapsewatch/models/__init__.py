"""Feature selection and encoding, churn models, and evaluation metrics."""
