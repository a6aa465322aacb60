SELECT DISTINCT sessionId, itemInSession, ts, userId, artist, song, date_id
FROM dated_listens
