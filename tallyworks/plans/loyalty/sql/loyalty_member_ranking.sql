WITH portions AS (
    SELECT order_id, portion_no::INT AS portion_no, customer_id, order_time::DATE AS order_date, item.dish, item.price
    FROM (SELECT *, unnest(dishes) AS item, generate_subscripts(dishes, 1) AS portion_no FROM delivery_orders)
    WHERE customer_id IS NOT NULL AND item.dish IS NOT NULL
), members AS (
    SELECT customer_id, min(start_date) AS join_date FROM subscriptions GROUP BY customer_id
)
SELECT portions.*,
       if(order_date >= join_date, 'Y', 'N') AS is_member,
       if(is_member = 'Y', rank() OVER (PARTITION BY customer_id, is_member ORDER BY order_date), NULL) AS ranking
FROM portions
LEFT JOIN members USING (customer_id)
