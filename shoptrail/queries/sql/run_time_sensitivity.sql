SELECT
    wait_hours,
    count(*) FILTER (missed) AS missed_events,
    missed_events / nullif(count(ts), 0) AS missed_share,
    count(*) FILTER (missed AND is_purchase) AS missed_purchases,
    coalesce(sum(revenue) FILTER (missed), 0)::DECIMAL(28, 4) AS missed_revenue
FROM (SELECT unnest([0, 1, 6, 24, 72]) AS wait_hours)
LEFT JOIN (
    SELECT *, loaded_at > event_date + to_hours(24 + wait_hours) AS missed
    FROM (SELECT *, unnest([0, 1, 6, 24, 72]) AS wait_hours FROM labelled_events WHERE ts IS NOT NULL)
) USING (wait_hours)
GROUP BY wait_hours
