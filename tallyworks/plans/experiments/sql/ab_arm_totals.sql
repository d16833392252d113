SELECT experiment_id, variant,
       count(*) AS n_users,
       sum(clicked)::BIGINT AS n_clicked,
       sum(converted)::BIGINT AS n_converted,
       sum(revenue) AS total_revenue,
       avg(clicked) AS ctr,
       avg(converted) AS conv_rate,
       avg(revenue) AS avg_revenue
FROM ab_events
GROUP BY ALL
