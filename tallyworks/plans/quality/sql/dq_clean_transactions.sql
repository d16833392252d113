WITH raw AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(value_date, ' '),
                    '\d{4}-\d\d?-\d\d?|(\d\d?/\d\d?/|\d\d?-\d\d?-|\d\d?-[A-Za-z]+-|[A-Za-z]+ \d\d?, )\d{4}')
                THEN try_strptime(trim(value_date, ' '),
                                  ['%m-%d-%Y', '%d/%m/%Y', '%d-%b-%Y', '%B %d, %Y', '%d-%B-%Y'])
           END AS other_layout,
           CASE WHEN regexp_full_match(trim(value_date, ' '), '\d{4}-\d\d?-\d\d?')
                THEN try_cast(value_date AS DATE) ELSE other_layout::DATE
           END::VARCHAR AS good_date,
           list_filter(['UPI', 'NEFT', 'IMPS', 'Card', 'Cash', 'Net Banking'],
                       lambda c: upper(replace(c, ' ', '')) = upper(translate(channel, '. ', '')))[1] AS good_channel,
           coalesce(trim(customer_id, ' '), '') = '' AS no_customer,
           NOT no_customer AND customer_id NOT IN (SELECT customer_id FROM risk_profiles) AS orphan,
           line_no = min(line_no) OVER (PARTITION BY transaction_id, customer_id, value_date, amount, channel) AS kept
    FROM bank_transactions
)
SELECT line_no, transaction_id, customer_id,
       coalesce(good_date, value_date) AS value_date,
       amount,
       coalesce(good_channel, channel) AS channel,
       category, transaction_status, memo,
       (amount IS NULL)::INT AS missing_amount_flag,
       no_customer::INT AS missing_customer_flag,
       ((amount < 0) IS TRUE)::INT AS negative_amount_flag,
       orphan::INT AS orphan_flag
FROM raw
WHERE kept
