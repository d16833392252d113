WITH portions AS (
    SELECT order_id, portion_no::INT AS portion_no, customer_id, order_time::DATE AS order_date, item.dish, item.price
    FROM (SELECT *, unnest(dishes) AS item, generate_subscripts(dishes, 1) AS portion_no FROM delivery_orders)
    WHERE customer_id IS NOT NULL AND item.dish IS NOT NULL
), members AS (
    SELECT customer_id, min(start_date) AS join_date FROM subscriptions GROUP BY customer_id
)
SELECT customer_id, join_date,
       count(*) FILTER (order_date < join_date) AS portions_before,
       coalesce(sum(price) FILTER (order_date < join_date), 0)::BIGINT AS spend_before,
       first(dish ORDER BY order_date DESC, dish) FILTER (order_date < join_date) AS last_dish_before,
       first(dish ORDER BY order_date, dish) FILTER (order_date > join_date) AS first_dish_after,
       coalesce(sum(price::BIGINT * if(dish = 'Ember Roll' OR order_date <= join_date + 6, 20, 10))
                FILTER (order_date BETWEEN join_date AND DATE '2021-01-31'), 0)::BIGINT AS member_points
FROM members
LEFT JOIN portions USING (customer_id)
GROUP BY customer_id, join_date
