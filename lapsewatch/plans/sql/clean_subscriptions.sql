SELECT subscription_id, customer_id, start_date, end_date, meals_regular,
       CASE WHEN meals_exceptional = 'NA'
            THEN CASE meals_regular WHEN 76 THEN 12 WHEN 152 THEN 13
                                    WHEN 304 THEN 13 WHEN 329 THEN 17 END
            ELSE $whole(meals_exceptional) END AS meals_exceptional,
       CASE WHEN renewal_date = 'NA' THEN 0 ELSE 1 END AS renewed,
       payment_status, product_name,
       $amount(meal_price) AS meal_price,
       $amount(product_discount) AS product_discount,
       $amount(plan_discount) AS plan_discount,
       $amount(total_discount) AS total_discount,
       $amount(total_price) AS total_price,
       $amount(total_credit) AS total_credit,
       (end_date - start_date)::INTEGER AS duration_days,
       CASE WHEN end_date = start_date THEN meals_regular::DOUBLE
            ELSE meals_regular::DOUBLE / (end_date - start_date) END AS meals_per_day
FROM subscriptions
