SELECT * EXCLUDE (as_of) FROM $dated_subscription_profiles WHERE as_of IS NULL
