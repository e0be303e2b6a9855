WITH outdated AS (
    SELECT * EXCLUDE (scope) FROM scoped_sessions WHERE scope = 'on time'
)
SELECT fresh.*, if(outdated.session_id IS NULL, 'insert', 'update') AS change
FROM (SELECT * FROM sessions_rebuild EXCEPT SELECT * FROM outdated) AS fresh
LEFT JOIN outdated
    ON fresh.unified_client IS NOT DISTINCT FROM outdated.unified_client AND fresh.session_id = outdated.session_id
UNION ALL
SELECT *, 'delete'
FROM outdated
ANTI JOIN sessions_rebuild AS fresh
    ON fresh.unified_client IS NOT DISTINCT FROM outdated.unified_client AND fresh.session_id = outdated.session_id
