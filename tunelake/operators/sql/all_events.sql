-- The four event tables as one, with each row's kind.
SELECT 'auth' AS kind, * FROM dated_logins
UNION ALL BY NAME SELECT 'listen' AS kind, * FROM dated_listens
UNION ALL BY NAME SELECT 'page_view' AS kind, * FROM dated_views
UNION ALL BY NAME SELECT 'status_change' AS kind, * FROM dated_changes
