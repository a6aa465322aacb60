-- The lines of the four logs, with every field that has its declared type.
SELECT line_id,
       kind,
       if(json_type(doc, 'ts') IN ('BIGINT', 'UBIGINT'),
          try_cast(doc ->> 'ts' AS BIGINT), NULL) AS ts,
       if(json_type(doc, 'sessionId') IN ('BIGINT', 'UBIGINT'),
          try_cast(doc ->> 'sessionId' AS BIGINT), NULL) AS sessionId,
       if(json_type(doc, 'itemInSession') IN ('BIGINT', 'UBIGINT'),
          try_cast(doc ->> 'itemInSession' AS INT), NULL) AS itemInSession,
       if(json_type(doc, 'userId') IN ('BIGINT', 'UBIGINT'),
          try_cast(doc ->> 'userId' AS BIGINT), NULL) AS userId,
       if(json_type(doc, 'firstName') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'firstName') AS firstName,
       if(json_type(doc, 'lastName') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'lastName') AS lastName,
       if(json_type(doc, 'gender') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'gender') AS gender,
       if(json_type(doc, 'registration') IN ('BIGINT', 'UBIGINT'),
          try_cast(doc ->> 'registration' AS BIGINT), NULL) AS registration,
       if(json_type(doc, 'level') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'level') AS level,
       if(json_type(doc, 'city') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'city') AS city,
       if(json_type(doc, 'zip') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'zip') AS zip,
       if(json_type(doc, 'state') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'state') AS state,
       if(json_type(doc, 'lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(doc ->> 'lon' AS DOUBLE), NULL) AS lon,
       if(json_type(doc, 'lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(doc ->> 'lat' AS DOUBLE), NULL) AS lat,
       if(json_type(doc, 'userAgent') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'userAgent') AS userAgent,
       if(json_type(doc, 'auth') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'auth') AS auth,
       if(json_type(doc, 'artist') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'artist') AS artist,
       if(json_type(doc, 'song') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'song') AS song,
       if(json_type(doc, 'duration') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(doc ->> 'duration' AS DOUBLE), NULL) AS duration,
       if(json_type(doc, 'page') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'page') AS page,
       if(json_type(doc, 'method') IN ('OBJECT', 'ARRAY'),
          NULL, doc ->> 'method') AS method,
       if(json_type(doc, 'status') IN ('BIGINT', 'UBIGINT'),
          try_cast(doc ->> 'status' AS INT), NULL) AS status,
       if(json_type(doc, 'success') = 'BOOLEAN', (doc ->> 'success') = 'true', NULL) AS success
FROM json_lines
WHERE known_kind AND NOT blank
