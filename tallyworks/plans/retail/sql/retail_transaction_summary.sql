WITH purchases AS (
    SELECT order_value, discount_amount,
           coalesce(list_unique([item.dish FOR item IN dishes]), 0) AS products,
           EXISTS (SELECT 1 FROM subscriptions s
                   WHERE s.customer_id = o.customer_id AND s.start_date <= o.order_time::DATE) AS by_member
    FROM delivery_orders o
)
SELECT CASE WHEN by_member THEN 'member' WHEN NOT by_member THEN 'non-member' ELSE 'all' END AS buyer_group,
       count(*) AS transactions,
       100 * count(*) / (SELECT nullif(count(*), 0) FROM delivery_orders) AS share_pct,
       avg(products) AS avg_distinct_products,
       avg(order_value) AS avg_revenue,
       avg(discount_amount) AS avg_discount,
       quantile_cont(order_value::DOUBLE, 0.25) AS p25_revenue,
       quantile_cont(order_value::DOUBLE, 0.5) AS median_revenue,
       quantile_cont(order_value::DOUBLE, 0.75) AS p75_revenue
FROM purchases
GROUP BY ROLLUP (by_member)
