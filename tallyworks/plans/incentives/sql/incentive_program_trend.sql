WITH programs AS (
    SELECT advisor_id, month_year,
           unnest(['retention', 'migration', 'rider', 'ci', 'referral']) AS program,
           unnest([0.30, 0.15, 0.20, 0.20, 0.15]) AS weight,
           unnest([retention_target, migration_target, rider_target, ci_target, referral_target]) AS target,
           unnest([retention_achieved, migration_achieved, rider_achieved, ci_achieved, referral_achieved]) AS achieved
    FROM (SELECT DISTINCT * FROM advisor_performance)
)
SELECT month_year, program,
       count(*) AS advisors,
       avg(if(target > 0 AND achieved IS NOT NULL, least(100 * (achieved / target), 130), 0)) AS program_pct
FROM programs
GROUP BY month_year, program
