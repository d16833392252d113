WITH items AS (
    SELECT DISTINCT l_orderkey AS basket, p_name AS product
    FROM lineitem
    JOIN part ON p_partkey = l_partkey
    WHERE isfinite(l_quantity) AND l_quantity >= 1
)
SELECT a.product AS product_a, b.product AS product_b, c.product AS product_c,
       count(*) AS baskets,
       (row_number() OVER (ORDER BY count(*) DESC, a.product, b.product, c.product))::INT AS place
FROM items a
JOIN items b ON b.basket = a.basket AND b.product > a.product
JOIN items c ON c.basket = a.basket AND c.product > b.product
GROUP BY a.product, b.product, c.product
QUALIFY place <= 10
