SELECT * EXCLUDE (scope) FROM kept_history WHERE scope = 'all days'
