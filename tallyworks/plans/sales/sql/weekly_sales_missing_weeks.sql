WITH reported AS (
    SELECT DISTINCT sales_region, isoyear(order_time)::INT AS iso_year, week(order_time)::INT AS week_number
    FROM delivery_orders
), region_years AS (
    SELECT sales_region, unnest((SELECT list(DISTINCT iso_year) FROM reported)) AS iso_year
    FROM (SELECT DISTINCT sales_region FROM reported WHERE sales_region IS NOT NULL)
)
SELECT *, unnest(generate_series(1, 52))::INT AS week_number FROM region_years
EXCEPT
SELECT * FROM reported
