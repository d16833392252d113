WITH cells AS (
    SELECT count(*) FILTER (variant = 'treatment' AND converted = 1)::DOUBLE AS a,
           count(*) FILTER (variant = 'treatment' AND converted <> 1)::DOUBLE AS b,
           count(*) FILTER (variant = 'control' AND converted = 1)::DOUBLE AS c,
           count(*) FILTER (variant = 'control' AND converted <> 1)::DOUBLE AS d
    FROM ab_events
    GROUP BY experiment_id
), tested AS (
    -- 3.8414... is the 95th percentile of chi-square with one degree of freedom.
    SELECT 100 * (a / (a + b) - c / (c + d)) AS lift,
           least(a, b, c, d) >= 5
               AND (a + b + c + d) * (a * d - b * c) ^ 2 / ((a + b) * (c + d) * (a + c) * (b + d))
                   > 3.841458820694124 AS significant
    FROM cells
)
SELECT count(*) AS n_experiments,
       count(*) FILTER (significant AND lift > 0) AS n_wins,
       count(*) FILTER (significant AND lift < 0) AS n_stops,
       coalesce(100 * n_wins / nullif(n_experiments, 0), 0) AS win_rate_pct,
       coalesce(avg(lift) FILTER (significant AND lift > 0), 0) AS avg_winner_lift_pp
FROM tested
