WITH lost AS (
    SELECT *, [regexp_replace(trim(lower(nfc_normalize(name)), ' '), ' +', ' ', 'g')
               FOR name IN [artist, song]] AS heard
    FROM unlisted_songs
), tidy AS (
    SELECT [regexp_replace(trim(lower(nfc_normalize(name)), ' '), ' +', ' ', 'g')
            FOR name IN [artist_name, title]] AS listed
    FROM songs
)
SELECT artist, song, listens,
       CASE WHEN artist IS NULL OR song IS NULL THEN 'missing_name'
            WHEN EXISTS (FROM tidy WHERE listed[1] = heard[1] AND listed[2] = heard[2])
                THEN 'spelling'
            WHEN EXISTS (FROM tidy WHERE listed[1] = heard[1]) THEN 'unknown_title'
            ELSE 'unknown_artist' END AS cause
FROM lost
