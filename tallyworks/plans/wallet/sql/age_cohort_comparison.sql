SELECT CASE WHEN sender_age <= 14 THEN '11-14' WHEN sender_age > 14 THEN '15-19' ELSE 'unknown' END AS age_group,
       count(DISTINCT sender_id) AS users,
       count(*) AS payments,
       avg(amount) AS avg_amount,
       avg(session_minutes) AS avg_session_minutes,
       100 * avg((transaction_status = 'Success')::INT) AS success_pct,
       payments / users AS payments_per_user
FROM upi_transactions
GROUP BY age_group
