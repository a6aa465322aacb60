WITH worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)),
spans AS (SELECT DISTINCT least(len(words), 10) AS span FROM worded WHERE is_item AND len(words) > 0),
passages AS (
    SELECT id, is_item, span, unnest(range(1, len(words) - span + 2)) AS start,
           unnest(list_transform(range(1, len(words) - span + 2),
                                 lambda i: array_to_string(words[i:i + span - 1], ' '))) AS passage
    FROM worded JOIN spans ON NOT is_item OR span = least(len(words), 10)),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.span)) AS word
    FROM passages d JOIN passages i USING (passage) WHERE i.is_item AND NOT d.is_item)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
