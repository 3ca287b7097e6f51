WITH cells AS (
    SELECT split_name, customer_id, feature AS slot_name, value AS slot_value FROM $snapshot_values
    UNION ALL
    SELECT split_name, customer_id, column_name || '=' || category, 1 FROM $member_categories
), outcomes AS (
    SELECT split_name, customer_id, slot_value::INTEGER AS churned
    FROM cells
    WHERE slot_name = 'churned'
)
SELECT split_name, customer_id, slot, slot_name, slot_value, churned
FROM cells JOIN $feature_slots USING (slot_name) JOIN outcomes USING (split_name, customer_id)
WHERE slot_value != 0
