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
), records AS (
    SELECT 'before' AS stage, * FROM raw
    UNION ALL
    SELECT 'after', * REPLACE (coalesce(good_date, value_date) AS value_date,
                               coalesce(good_channel, channel) AS channel)
    FROM raw
    WHERE kept
), counted AS (
    SELECT stage,
           count(line_no) AS total_rows,
           total_rows - count(DISTINCT (transaction_id, customer_id, value_date, amount, channel))
                        FILTER (line_no IS NOT NULL) AS duplicates,
           count(line_no) FILTER (amount IS NULL) AS missing_amount,
           count(line_no) FILTER (no_customer) AS missing_customer,
           count(line_no) FILTER (amount < 0) AS negative_amount,
           count(line_no) FILTER ((good_channel = channel) IS NOT TRUE) AS bad_channel,
           count(line_no) FILTER (orphan) AS orphans,
           count(line_no) FILTER ((good_date = value_date) IS NOT TRUE) AS bad_date
    FROM (VALUES ('before'), ('after')) stages(stage)
    LEFT JOIN records USING (stage)
    GROUP BY stage
)
SELECT *,
       duplicates + missing_amount + missing_customer + negative_amount + bad_channel + orphans + bad_date
           AS total_issues,
       if(total_rows = 0, 100, greatest(0, 100 * (1 - total_issues / total_rows))) AS score_pct
FROM counted
