-- Every event once per rule set, with the row-level rules that it breaks.
SELECT
    *,
    ts NOT BETWEEN as_of - INTERVAL 365 DAY AND as_of + INTERVAL 1 DAY AS bad_time,
    NOT list_contains(expected, event_name) AS bad_name,
    is_purchase AND coalesce(revenue <= min_revenue, revenue_text IS NOT NULL) AS bad_revenue,
    regexp_matches(user_agent, bots, 'i') AS bad_agent
FROM (SELECT *, unnest(['default', 'strict']) AS rule_set FROM labelled_events) JOIN rule_sets USING (rule_set)
