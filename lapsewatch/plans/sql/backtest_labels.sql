SELECT as_of, customer_id,
       CASE WHEN bool_or(start_date <= as_of + INTERVAL 6 MONTH
                         AND end_date > as_of + INTERVAL 6 MONTH) THEN 0 ELSE 1 END AS churned
FROM (SELECT *, unnest(['2017-08-02', '2018-02-02', '2018-08-02'])::DATE AS as_of
      FROM subscriptions
      WHERE customer_id IS NOT NULL)
GROUP BY as_of, customer_id
HAVING bool_or(start_date <= as_of AND end_date > as_of)
