SELECT feature_used,
       count(DISTINCT sender_id) AS users,
       100 * users / (SELECT count(DISTINCT sender_id) FROM upi_transactions) AS adoption_pct
FROM upi_transactions
WHERE feature_used IS NOT NULL
GROUP BY feature_used
