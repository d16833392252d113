SELECT platform,
       count(*) AS orders,
       avg(order_value) AS avg_order_value,
       avg(discount_amount) AS avg_discount,
       avg(order_value - coalesce(discount_amount, 0)) AS avg_net_value,
       avg(try_cast(regexp_extract(duration, '[0-9]+(\.[0-9]+)?') AS DOUBLE)) AS avg_delivery_minutes,
       100 * count(*) FILTER (payment_method = 'UPI') / count(*) AS upi_pct,
       100 * avg(peak) AS peak_pct_of_own,
       100 * sum(peak) / nullif(sum(sum(peak)) OVER (), 0) AS peak_share_pct
FROM (SELECT *, (hour(order_time) BETWEEN 18 AND 21)::INT AS peak FROM delivery_orders)
GROUP BY platform
