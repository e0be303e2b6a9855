SELECT * EXCLUDE (scope, session_id) FROM scoped_sessions WHERE scope = 'timely'
