WITH payments AS (
    SELECT *, lead(txn_time::DATE, 2) OVER (PARTITION BY sender_id ORDER BY txn_time) - txn_time::DATE AS days_to_third
    FROM upi_transactions
), senders AS (
    SELECT count(*) AS paid, min(days_to_third) <= 30 AS active, bool_or(transaction_status <> 'Success') AS failed
    FROM payments
    GROUP BY sender_id
)
SELECT count(*) AS users,
       count(*) FILTER (paid > 1) AS second_payment_users,
       count(*) FILTER (active) AS active_users,
       count(*) FILTER (paid = 1) AS one_payment_users,
       count(*) FILTER (paid = 1 AND failed) AS failed_first_users,
       coalesce(100 * second_payment_users / nullif(users, 0), 0) AS first_to_second_pct,
       coalesce(100 * active_users / nullif(second_payment_users, 0), 0) AS second_to_active_pct,
       coalesce(100 * active_users / nullif(users, 0), 0) AS overall_active_pct,
       coalesce(100 * failed_first_users / nullif(one_payment_users, 0), 0) AS churn_after_fail_pct
FROM senders
