SELECT date_id, coalesce(nullif(named, ''), 'unknown') AS platform, count(*) AS views,
       count(DISTINCT userId) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY date_id) AS share
FROM (
    SELECT *, lower(trim(regexp_extract(userAgent, '^[^(]*\(([^;)]*)[;)]', 1), ' ')) AS named
    FROM dated_views
)
WHERE ts IS NOT NULL
GROUP BY date_id, platform
