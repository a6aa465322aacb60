-- The well-formed records of the delivered CSV files.
WITH split AS (
    SELECT line_id,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS texts
    FROM song_csv_lines
    WHERE file_name LIKE '%csv'
      AND regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){10}')
      AND ltrim(line, chr(65279)) <> 'song_id,artist_name,title,album,track_length,year,key,'
                                  || 'key_confidence,loudness,song_hotttnesss,tempo'
), typed AS (
    SELECT *,
           [if(regexp_full_match(text, ' *[+-]?[0-9]+ *'), try_cast(text AS INT), NULL)
            FOR text IN texts] AS wholes,
           [if(regexp_full_match(text, '[-+ 0-9.eE]*') AND isfinite(try_cast(text AS DOUBLE)),
               try_cast(text AS DOUBLE), NULL) FOR text IN texts] AS reals
    FROM split
)
SELECT line_id, texts[1] AS song_id, texts[2] AS artist_name, texts[3] AS title, texts[4] AS album,
       reals[5] AS track_length, wholes[6] AS year, wholes[7] AS key, reals[8] AS key_confidence,
       reals[9] AS loudness, reals[10] AS song_hotttnesss, reals[11] AS tempo
FROM typed
