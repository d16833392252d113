WITH stays AS (
    SELECT DISTINCT customer_id, stay.* FROM (SELECT customer_id, unnest(node_stays) AS stay FROM risk_profiles)
), per_node AS (
    SELECT customer_id, node_no,
           sum(end_date - start_date) FILTER (end_date <> DATE '9999-12-31')::DOUBLE AS days
    FROM stays
    WHERE node_no IS NOT NULL
    GROUP BY customer_id, node_no
)
SELECT bank_region,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT node_no) AS nodes,
       avg(days) AS avg_days,
       quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.8) AS p80_days,
       quantile_cont(days, 0.95) AS p95_days
FROM risk_profiles
LEFT JOIN per_node USING (customer_id)
GROUP BY bank_region
