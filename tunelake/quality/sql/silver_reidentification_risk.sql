WITH members AS (
    SELECT DISTINCT userId, unnest(['place', 'person', 'device', 'all']) AS attribute_set,
           unnest([[state, city],
                   [state, city, gender, level],
                   [state, city, gender, level, userAgent],
                   [state, city, gender, level, userAgent, registration::TEXT]]) AS class
    FROM page_view_events
    WHERE userId IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY attribute_set, class) AS size FROM members
)
SELECT attribute_set, count(DISTINCT class) AS classes,
       count(*) FILTER (size = 1) AS single_classes,
       count(DISTINCT userId) FILTER (size = 1) AS singled_out_users,
       count(DISTINCT userId) FILTER (size < 5) AS exposed_users, count(DISTINCT userId) AS users
FROM (SELECT unnest(['place', 'person', 'device', 'all']) AS attribute_set)
LEFT JOIN sized USING (attribute_set)
GROUP BY ALL
