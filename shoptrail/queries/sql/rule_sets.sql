-- The validator's default rules, and those of the strict audit.
SELECT
    'default' AS rule_set, TIMESTAMP '2025-03-09 06:00:00' AS as_of,
    ['page_viewed', 'email_filled_on_popup', 'product_added_to_cart', 'checkout_started', 'checkout_completed']
        AS expected,
    0 AS min_revenue, 'bot|crawler|spider|ahrefs' AS bots, 0.1 AS anonymous_limit, 0.5 AS min_ratio,
    INTERVAL 1 DAY AS gap, 100 AS event_limit
UNION ALL
SELECT
    'strict', TIMESTAMP '2026-03-01 00:00:00',
    [
        'page_viewed', 'email_filled_on_popup', 'product_added_to_cart', 'checkout_started', 'checkout_completed',
        'product_viewed', 'search_submitted'
    ],
    50, 'bot[/ ]|crawler|spider|ahrefs|^$', 0.02, 0.8, INTERVAL 2 DAY, 25
