SELECT * REPLACE (
    if(kind IN ('listen', 'page_view'), auth, NULL) AS auth,
    if(kind IN ('listen', 'page_view'), artist, NULL) AS artist,
    if(kind IN ('listen', 'page_view'), song, NULL) AS song,
    if(kind IN ('listen', 'page_view'), duration, NULL) AS duration,
    if(kind = 'page_view', page, NULL) AS page,
    if(kind = 'page_view', method, NULL) AS method,
    if(kind = 'page_view', status, NULL) AS status,
    if(kind = 'auth', success, NULL) AS success
)
FROM parsed_lines
