WITH dummies AS $dummy_categories
SELECT split_name, customer_id,
       r.category_index AS region_slot,
       (SELECT count(*) FROM dummies WHERE column_name = 'region')::INTEGER AS region_width,
       s.category_index AS street_slot,
       (SELECT count(*) FROM dummies WHERE column_name = 'street_id')::INTEGER AS street_width
FROM $split_members
LEFT JOIN dummies r ON r.column_name = 'region' AND r.category = region
LEFT JOIN dummies s ON s.column_name = 'street_id' AND s.category = street_id::VARCHAR
