WITH programs AS (
    SELECT advisor_id, month_year,
           unnest(['retention', 'migration', 'rider', 'ci', 'referral']) AS program,
           unnest([0.30, 0.15, 0.20, 0.20, 0.15]) AS weight,
           unnest([retention_target, migration_target, rider_target, ci_target, referral_target]) AS target,
           unnest([retention_achieved, migration_achieved, rider_achieved, ci_achieved, referral_achieved]) AS achieved
    FROM (SELECT DISTINCT * FROM advisor_performance)
), scored AS (
    SELECT advisor_id,
           round(sum(weight * if(target > 0 AND achieved IS NOT NULL, least(100 * (achieved / target), 130), 0))
                 ::DECIMAL(24, 6), 1)::DOUBLE AS score
    FROM programs
    GROUP BY advisor_id, month_year
)
SELECT team_lead.manager_id AS area_manager_id,
       count(DISTINCT advisor_id) AS advisors,
       avg(score) AS avg_score,
       sum(CASE WHEN score < 60 THEN 0 WHEN score < 70 THEN 2000 WHEN score < 80 THEN 5000
                WHEN score < 90 THEN 8000 ELSE 12000 END)::BIGINT AS total_paid,
       100 * avg((score >= 90)::INT) AS top_slab_month_pct,
       100 * count(DISTINCT advisor_id) FILTER (score >= 90) / advisors AS top_slab_advisor_pct
FROM scored
LEFT JOIN employees advisor ON advisor.employee_id = advisor_id
LEFT JOIN employees team_lead ON team_lead.employee_id = advisor.manager_id
GROUP BY area_manager_id
