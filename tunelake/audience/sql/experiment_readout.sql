WITH people AS (
    SELECT min(tag) AS arm, unnest(['active_days', 'log_views', 'upgraded', 'cancelled']) AS metric,
           unnest([count(DISTINCT date_id), ln(count(*)),
                   sign(count(*) FILTER (page = 'Submit Upgrade')),
                   sign(count(*) FILTER (page = 'Cancel Account'))]) AS value
    FROM dated_views
    WHERE userId IS NOT NULL AND ts IS NOT NULL
    GROUP BY userId
    HAVING count(DISTINCT tag) = 1
), arms AS (
    SELECT metric, arm, count(*) AS users, avg(value) AS mean, var_samp(value) / count(*) AS noise
    FROM people
    GROUP BY ALL
)
SELECT this.metric, this.arm, this.users, this.mean,
       (this.mean - control.mean) / nullif(sqrt(this.noise + control.noise), 0) AS z_score
FROM arms this
LEFT JOIN arms control
       ON control.metric = this.metric AND control.arm = 'control' AND this.arm <> 'control'
