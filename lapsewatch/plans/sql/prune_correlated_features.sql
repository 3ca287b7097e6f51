WITH features AS (
    SELECT * FROM $numeric_columns WHERE feature != 'churned'
), dropped AS (
    SELECT DISTINCT ON (later.feature) later.feature, earlier.feature AS dropped_by, r
    FROM features later
    JOIN features earlier ON earlier.feature_no < later.feature_no
    JOIN $feature_correlations ON feature_a = least(earlier.feature, later.feature)
                              AND feature_b = greatest(earlier.feature, later.feature)
    WHERE r >= 0.3
    ORDER BY earlier.feature_no
)
SELECT feature, feature_no, dropped_by IS NULL AS kept, dropped_by, r
FROM features LEFT JOIN dropped USING (feature)
