SELECT date_id,
       count(*) FILTER (listed) AS matched_before,
       count(*) FILTER (NOT listed AND delivered) AS recovered,
       count(*) FILTER (NOT listed AND NOT delivered) AS still_unmatched
FROM (
    SELECT date_id,
           EXISTS (FROM songs WHERE artist_name = artist AND title = song) AS listed,
           EXISTS (FROM delivered_songs WHERE artist_name = artist AND title = song) AS delivered
    FROM dated_listens
    WHERE ts IS NOT NULL
)
GROUP BY ALL
