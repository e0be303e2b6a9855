SELECT
    pkey,
    ts,
    clean_channel AS channel,
    list_position([step IS NOT NULL FOR step IN [step_1, step_2, step_3, step_4, 'direct']], true) AS rule_no
FROM labelled_events
