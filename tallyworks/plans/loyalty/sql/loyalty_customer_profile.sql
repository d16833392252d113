WITH portions AS (
    SELECT order_id, portion_no::INT AS portion_no, customer_id, order_time::DATE AS order_date, item.dish, item.price
    FROM (SELECT *, unnest(dishes) AS item, generate_subscripts(dishes, 1) AS portion_no FROM delivery_orders)
    WHERE customer_id IS NOT NULL AND item.dish IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, dish) AS times FROM portions
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY customer_id ORDER BY order_date) AS by_date,
           rank() OVER (PARTITION BY customer_id ORDER BY times DESC) AS by_times
    FROM counted
)
SELECT customer_id,
       sum(coalesce(price, 0))::BIGINT AS total_spend,
       count(DISTINCT order_date) AS visit_days,
       string_agg(DISTINCT dish, ', ' ORDER BY dish) FILTER (by_date = 1) AS first_dishes,
       string_agg(DISTINCT dish, ', ' ORDER BY dish) FILTER (by_times = 1) AS favourite_dishes,
       max(times) AS favourite_count,
       sum(coalesce(price, 0)::BIGINT * if(dish = 'Ember Roll', 20, 10))::BIGINT AS points
FROM ranked
GROUP BY customer_id
