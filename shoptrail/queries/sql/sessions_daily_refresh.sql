(SELECT * FROM earlier_sessions EXCEPT ALL SELECT * FROM sessions_stale_preview)
UNION ALL
SELECT * EXCLUDE (scope), DATE '2025-03-09' FROM scoped_sessions WHERE scope = 'yesterday'
