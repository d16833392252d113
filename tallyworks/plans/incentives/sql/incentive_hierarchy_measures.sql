WITH programs AS (
    SELECT advisor_id, month_year,
           unnest(['retention', 'migration', 'rider', 'ci', 'referral']) AS program,
           unnest([0.30, 0.15, 0.20, 0.20, 0.15]) AS weight,
           unnest([retention_target, migration_target, rider_target, ci_target, referral_target]) AS target,
           unnest([retention_achieved, migration_achieved, rider_achieved, ci_achieved, referral_achieved]) AS achieved
    FROM (SELECT DISTINCT * FROM advisor_performance)
), members AS (
    SELECT programs.*,
           try_strptime(replace(month_year, '-', '-20'), '%b-%Y')::DATE AS month_start,
           unnest(['team', 'area', 'company']) AS grain,
           unnest([advisor.manager_id, team_lead.manager_id, NULL]) AS leader_id
    FROM programs
    LEFT JOIN employees advisor ON advisor.employee_id = advisor_id
    LEFT JOIN employees team_lead ON team_lead.employee_id = advisor.manager_id
    WHERE strftime(month_start, '%b-%y') = month_year
), by_program AS (
    SELECT grain, leader_id, month_start, program, weight,
           count(*) AS advisors,
           if(sum(target) > 0, 100 * coalesce(sum(achieved), 0) / sum(target), 0) AS pct,
           avg(if(target > 0, 100 * (coalesce(achieved, 0) / target), 0)) AS mean_pct
    FROM members
    GROUP BY ALL
), measures AS (
    SELECT grain, leader_id, month_start, advisors,
           sum(weight * pct) AS score,
           max(pct) FILTER (program = 'retention') AS retention_pct,
           max(pct) FILTER (program = 'rider') AS rider_pct,
           max(pct) FILTER (program = 'ci') AS ci_pct,
           sum(weight * mean_pct) AS avg_advisor_score
    FROM by_program
    GROUP BY ALL
)
SELECT m.*, 100 * (m.score - earlier.score) / nullif(earlier.score, 0) AS score_change_pct
FROM measures m
LEFT JOIN measures earlier
    ON earlier.grain = m.grain
   AND earlier.leader_id IS NOT DISTINCT FROM m.leader_id
   AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
