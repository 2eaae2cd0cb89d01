WITH q_table AS (SELECT state_id, action, q_value FROM $q_value_iteration WHERE discount_pct = 95),
best AS (SELECT state_id AS next_state_id, max(q_value) AS state_value FROM q_table GROUP BY ALL)
SELECT
    episode_id,
    step,
    if(done, reward, reward + 0.95 * coalesce(state_value, 0)) AS target,
    q_value AS q_taken,
    pow(target - q_value, 2) AS squared_error
FROM $distinct_steps
LEFT JOIN best USING (next_state_id)
LEFT JOIN q_table USING (state_id, action)
WHERE env = 'maze' AND state_id IS NOT NULL AND next_state_id IS NOT NULL
