WITH programs AS (
    SELECT advisor_id, month_year,
           unnest(['retention', 'migration', 'rider', 'ci', 'referral']) AS program,
           unnest([0.30, 0.15, 0.20, 0.20, 0.15]) AS weight,
           unnest([retention_target, migration_target, rider_target, ci_target, referral_target]) AS target,
           unnest([retention_achieved, migration_achieved, rider_achieved, ci_achieved, referral_achieved]) AS achieved
    FROM (SELECT DISTINCT * FROM advisor_performance)
), scored AS (
    SELECT advisor_id, month_year,
           round(sum(weight * if(target > 0 AND achieved IS NOT NULL, least(100 * (achieved / target), 130), 0))
                 ::DECIMAL(24, 6), 1)::DOUBLE AS score
    FROM programs
    GROUP BY advisor_id, month_year
), paid AS (
    SELECT manager_id AS team_lead_id, month_year, score,
           CASE WHEN score < 60 THEN 0 WHEN score < 70 THEN 2000 WHEN score < 80 THEN 5000
                WHEN score < 90 THEN 8000 ELSE 12000 END AS payout
    FROM scored
    LEFT JOIN employees ON employee_id = advisor_id
), teams AS (
    SELECT team_lead_id, month_year, count(*) AS advisors, avg(score) AS avg_score, sum(payout)::BIGINT AS total_paid
    FROM paid
    WHERE team_lead_id IS NOT NULL
    GROUP BY ALL
)
SELECT t.team_lead_id, t.month_year, advisors, avg_score, total_paid,
       avg(p.score) AS peer_score, avg(p.payout) AS peer_avg_paid, avg_score - avg(p.score) AS score_gap
FROM teams t
LEFT JOIN paid p ON p.month_year = t.month_year AND p.team_lead_id IS DISTINCT FROM t.team_lead_id
GROUP BY t.team_lead_id, t.month_year, advisors, avg_score, total_paid
