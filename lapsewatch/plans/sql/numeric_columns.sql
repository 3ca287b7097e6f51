-- The 49 numeric features in order of precedence, then the label.
SELECT unnest(names) AS feature, generate_subscripts(names, 1)::INTEGER AS feature_no
FROM (
    SELECT ['meals_regular_total', 'meals_regular_mean', 'meals_exceptional_total',
            'meals_exceptional_mean', 'tenure_days', 'subscription_count', 'paid_count',
            'unpaid_count', 'paid_share', 'meal_price_mean', 'product_discount_total',
            'plan_discount_total', 'discount_total', 'price_total', 'credit_total',
            'subscribed_days', 'duration_mean', 'meals_per_day_mean', 'custom_event_count',
            'other_product_count', 'inactive_12m', 'inactive_6m', 'inactive_now',
            'complaint_count', 'complaints_per_day']
           || ['product_' || code FOR code IN range(1, 9)] || ['product_unknown']
           || ['complaint_type_' || code FOR code IN range(1, 10)] || ['complaint_type_unknown']
           || ['solution_type_' || code FOR code IN range(1, 5)] || ['solution_type_unknown']
           || ['churned'] AS names
)
