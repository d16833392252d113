WITH runners AS (
    SELECT floor((min(order_time)::DATE - DATE '2021-01-01') / 7)::INT + 1 AS week_no
    FROM delivery_orders
    WHERE runner_id IS NOT NULL
    GROUP BY runner_id
)
SELECT week_no, DATE '2021-01-01' + 7 * (week_no - 1) AS week_start, count(*) AS runners
FROM runners
GROUP BY week_no
