WITH programs AS (
    SELECT advisor_id, month_year,
           unnest(['retention', 'migration', 'rider', 'ci', 'referral']) AS program,
           unnest([0.30, 0.15, 0.20, 0.20, 0.15]) AS weight,
           unnest([retention_target, migration_target, rider_target, ci_target, referral_target]) AS target,
           unnest([retention_achieved, migration_achieved, rider_achieved, ci_achieved, referral_achieved]) AS achieved
    FROM (SELECT DISTINCT * FROM advisor_performance)
), percents AS (
    SELECT manager_id AS team_lead_id, month_year, program,
           if(target > 0 AND achieved IS NOT NULL, least(100 * (achieved / target), 130), 0) AS pct
    FROM programs
    LEFT JOIN employees ON employee_id = advisor_id
)
SELECT team_lead_id, month_year, program,
       count(*) AS advisors,
       avg(pct) AS team_pct,
       sum(sum(pct)) OVER peers / sum(count(*)) OVER peers AS peer_pct,
       team_pct - peer_pct AS gap_pp,
       sum(sum(pct)) OVER everyone / sum(count(*)) OVER everyone AS program_pct
FROM percents
GROUP BY team_lead_id, month_year, program
WINDOW everyone AS (PARTITION BY month_year, program),
       peers AS (PARTITION BY month_year, program
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY team_lead_id IS NOT NULL
