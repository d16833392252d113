WITH typed AS (
    SELECT date_trunc('month', order_time)::DATE AS month_start,
           try_cast(regexp_extract(distance, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS km,
           list_sum([item.price FOR item IN dishes]) AS price,
           flatten([string_split(lower(item.extras), ',') FOR item IN dishes]) AS entries
    FROM delivery_orders
)
SELECT month_start,
       count(*) AS orders,
       coalesce(sum(price), 0)::BIGINT AS dish_revenue,
       coalesce(sum(len([e FOR e IN entries IF trim(e, ' ') NOT IN ('', 'null', 'nan')])), 0)::BIGINT AS extras_revenue,
       sum(0.3 * km) AS runner_cost,
       dish_revenue - runner_cost AS margin,
       margin + extras_revenue AS margin_with_extras
FROM typed
WHERE km > 0
GROUP BY month_start
