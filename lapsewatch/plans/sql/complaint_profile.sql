SELECT * EXCLUDE (as_of) FROM $dated_complaint_profiles WHERE as_of IS NULL
