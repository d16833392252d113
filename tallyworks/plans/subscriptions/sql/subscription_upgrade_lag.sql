WITH lags AS (
    SELECT min(start_date - first_trial) AS days
    FROM subscriptions
    JOIN (SELECT customer_id, min(start_date) AS first_trial FROM subscriptions WHERE plan_code = 0 GROUP BY ALL)
        USING (customer_id)
    WHERE plan_code = 3 AND start_date >= first_trial
    GROUP BY customer_id
)
SELECT bucket,
       if(bucket = 1, 0, 30 * bucket - 29) AS from_day,
       30 * bucket AS to_day,
       count(*) AS customers,
       avg(days) AS avg_days
FROM (SELECT days, (greatest(days - 1, 0) // 30 + 1)::INT AS bucket FROM lags)
GROUP BY bucket
