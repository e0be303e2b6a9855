SELECT * EXCLUDE (scope) FROM scoped_sessions WHERE scope = 'all'
