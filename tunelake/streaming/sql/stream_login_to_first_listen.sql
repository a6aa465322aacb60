SELECT login.sessionId, login.ts AS login_ts, min(heard.ts) AS first_listen_ts,
       first_listen_ts - login_ts AS wait_ms
FROM auth_events login
LEFT JOIN listen_events heard
       ON heard.sessionId = login.sessionId AND heard.ts BETWEEN login.ts AND login.ts + 1800000
WHERE success AND login.sessionId IS NOT NULL AND login.ts IS NOT NULL
GROUP BY login.sessionId, login.ts
