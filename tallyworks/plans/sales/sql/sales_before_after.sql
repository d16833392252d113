WITH spans AS (
    SELECT change_date, unnest([4, 12]) AS weeks
    FROM (VALUES (DATE '2020-06-15'), (DATE '2019-06-17'), (DATE '2018-06-18')) dates(change_date)
)
SELECT change_date, weeks,
       coalesce(sum(order_value) FILTER (order_time < change_date), 0)::DECIMAL(22, 2) AS sales_before,
       coalesce(sum(order_value) FILTER (order_time >= change_date), 0)::DECIMAL(22, 2) AS sales_after,
       (sales_after - sales_before)::DECIMAL(22, 2) AS sales_change,
       100 * sales_change / nullif(sales_before, 0) AS change_pct
FROM spans
LEFT JOIN delivery_orders ON order_time::DATE BETWEEN change_date - 7 * weeks AND change_date + 7 * weeks - 1
GROUP BY change_date, weeks
