WITH programs AS (
    SELECT advisor_id, month_year,
           unnest(['retention', 'migration', 'rider', 'ci', 'referral']) AS program,
           unnest([0.30, 0.15, 0.20, 0.20, 0.15]) AS weight,
           unnest([retention_target, migration_target, rider_target, ci_target, referral_target]) AS target,
           unnest([retention_achieved, migration_achieved, rider_achieved, ci_achieved, referral_achieved]) AS achieved
    FROM (SELECT DISTINCT * FROM advisor_performance)
), scored AS (
    SELECT try_strptime(replace(month_year, '-', '-20'), '%b-%Y')::DATE AS month_start,
           round(sum(weight * if(target > 0 AND achieved IS NOT NULL, least(100 * (achieved / target), 130), 0))
                 ::DECIMAL(24, 6), 1) AS score
    FROM programs
    WHERE strftime(month_start, '%b-%y') = month_year
    GROUP BY advisor_id, month_year
), months AS (
    SELECT month_start,
           count(*) FILTER (score < 60) AS no_incentive,
           count(*) FILTER (score >= 60 AND score < 70) AS bronze,
           count(*) FILTER (score >= 70 AND score < 80) AS silver,
           count(*) FILTER (score >= 80 AND score < 90) AS gold,
           count(*) FILTER (score >= 90) AS platinum,
           100 * platinum / count(*) AS platinum_pct,
           2000 * bronze + 5000 * silver + 8000 * gold + 12000 * platinum AS total_paid
    FROM scored
    GROUP BY month_start
)
SELECT m.*, m.total_paid - earlier.total_paid AS paid_change
FROM months m
LEFT JOIN months earlier ON earlier.month_start + INTERVAL 1 MONTH = m.month_start
