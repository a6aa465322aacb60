WITH cities AS (
    SELECT stateName, city, count(*) AS plays,
           sum(count(*)) OVER (PARTITION BY stateName)::BIGINT AS state_plays
    FROM gold_plays
    WHERE stateName IS NOT NULL
    GROUP BY stateName, city
)
SELECT stateName,
       row_number() OVER (PARTITION BY stateName ORDER BY plays DESC, city)::INT AS position,
       city, plays, state_plays, plays / state_plays AS share
FROM cities
WHERE city IS NOT NULL
QUALIFY position <= 5
