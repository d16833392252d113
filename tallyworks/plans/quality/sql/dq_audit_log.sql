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
), counted AS (
    SELECT [count(*),
            count(*) FILTER (kept AND (good_date = value_date) IS NOT TRUE),
            count(*) FILTER (kept AND (good_channel = channel) IS NOT TRUE)] AS found,
           [count(*) FILTER (kept),
            count(*) FILTER (kept AND good_date IS NULL),
            count(*) FILTER (kept AND good_channel IS NULL)] AS remaining,
           [count(*) FILTER (kept AND amount IS NULL),
            count(*) FILTER (kept AND no_customer),
            count(*) FILTER (kept AND amount < 0),
            count(*) FILTER (kept AND orphan)] AS flagged
    FROM raw
), entries AS (
    SELECT 'VR-0' || unnest(range(1, 8)) AS rule_id,
           unnest(found || flagged) AS before_count,
           unnest(remaining || flagged) AS after_count,
           unnest(['Repeats removed; the earliest line of each is kept',
                   'Value dates rewritten as yyyy-MM-dd; unreadable ones are left as typed',
                   'Channels given their proper spelling; unknown ones are left as typed',
                   'Records without an amount flagged',
                   'Records without a customer flagged',
                   'Records with a negative amount flagged',
                   'Records whose customer is not in the customer master flagged']) AS note
    FROM counted
)
SELECT rule_id, before_count, after_count, before_count - after_count AS records_affected, note
FROM entries
