WITH meals AS (
    SELECT subscription_id, meals_regular, meals_exceptional = 'NA' AS is_token,
           $whole(meals_exceptional) AS known
    FROM subscriptions
), means AS (
    SELECT meals_regular, round(avg(known))::INTEGER AS mean FROM meals GROUP BY ALL
)
SELECT subscription_id, meals_regular,
       CASE WHEN is_token THEN mean ELSE known END AS meals_exceptional,
       coalesce(is_token AND mean IS NOT NULL, false) AS imputed
FROM meals LEFT JOIN means USING (meals_regular)
