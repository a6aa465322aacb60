WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS lines FROM json_lines WHERE doc IS NOT NULL
), entries AS (
    SELECT DISTINCT ON (line_id, key) kind, arrival_day, lines, key AS field, type
    FROM objects, json_each(doc)
    ORDER BY id DESC
)
SELECT kind, field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS line_count, count(*) / max(lines) AS share,
       min(arrival_day) AS first_day, max(arrival_day) AS last_day
FROM entries
GROUP BY ALL
