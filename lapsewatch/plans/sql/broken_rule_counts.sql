WITH counts AS (
    SELECT 'subscriptions' AS table_name, count(*) AS row_count,
           count(*) - count(DISTINCT subscription_id) AS repeated_id,
           count(*) FILTER (start_date IS NULL OR end_date IS NULL) AS null_date,
           count(*) - count(customer_id) AS null_customer,
           count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customers))
               AS unknown_customer,
           count(*) FILTER (end_date < start_date) AS end_before_start,
           count(plan_id) FILTER (plan_id NOT IN (SELECT plan_id FROM price_plans)) AS unknown_plan,
           count(*) - count(*) FILTER (payment_status IN ('Paid', 'Not Paid')) AS odd_status,
           count(*) FILTER (total_price != 'NA' AND $amount(total_price) IS NULL) AS bad_price,
           count(*) FILTER (
               $amount(total_discount) != $amount(product_discount) + $amount(plan_discount)
           ) AS discount_mismatch
    FROM subscriptions
    UNION ALL BY NAME
    SELECT 'complaints' AS table_name, count(*) AS row_count,
           count(*) - count(DISTINCT complaint_id) AS repeated_id,
           count(*) - count(complaint_date) AS null_date,
           count(*) - count(customer_id) AS null_customer,
           count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customers))
               AS unknown_customer
    FROM complaints
    UNION ALL BY NAME
    SELECT 'deliveries' AS table_name, count(*) AS row_count,
           count(*) - count(DISTINCT delivery_id) AS repeated_id,
           count(*) - count(delivery_date) AS null_date,
           count(subscription_id) FILTER (
               subscription_id NOT IN (SELECT subscription_id FROM subscriptions)
           ) AS unknown_subscription
    FROM deliveries
)
SELECT table_name, rule_name, row_count, failed_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME rule_name VALUE failed_count)
