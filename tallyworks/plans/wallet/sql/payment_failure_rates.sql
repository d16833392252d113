WITH numbered AS (
    SELECT transaction_type,
           CASE WHEN sender_age <= 14 THEN '11-14' WHEN sender_age > 14 THEN '15-19' ELSE 'unknown' END AS own_group,
           (transaction_status <> 'Success')::INT AS failed,
           row_number() OVER (PARTITION BY sender_id, transaction_type ORDER BY txn_time, transaction_id) AS use_no
    FROM upi_transactions
)
SELECT transaction_type, age_group,
       count(*) AS payments,
       count(*) FILTER (use_no = 1) AS first_uses,
       100 * avg(failed) AS failure_pct,
       100 * avg(failed) FILTER (use_no = 1) AS first_failure_pct,
       100 * avg(failed) FILTER (use_no > 1) AS repeat_failure_pct
FROM (SELECT *, unnest([own_group, 'all']) AS age_group FROM numbered)
GROUP BY transaction_type, age_group
