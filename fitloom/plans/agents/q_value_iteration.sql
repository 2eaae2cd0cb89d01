WITH RECURSIVE edges AS (
    SELECT *, unnest([90, 95]) AS discount_pct FROM transitions WHERE isfinite(prob) AND isfinite(reward)
),
sweeps AS (
    SELECT DISTINCT 0 AS sweep, discount_pct, state_id, action, 0::DOUBLE AS q_value FROM edges
    UNION ALL
    SELECT
        sweep + 1, discount_pct, state_id, action,
        sum(prob * (reward + discount_pct / 100 * coalesce(state_value, 0)))
    FROM sweeps
    JOIN edges USING (discount_pct, state_id, action)
    LEFT JOIN (
        SELECT discount_pct, state_id AS next_state_id, max(q_value) AS state_value FROM sweeps GROUP BY ALL
    ) USING (discount_pct, next_state_id)
    WHERE sweep < 50
    GROUP BY ALL
),
solved AS (SELECT *, max(q_value) OVER (PARTITION BY discount_pct, state_id) AS best FROM sweeps WHERE sweep = 50)
SELECT
    discount_pct, state_id, action, q_value,
    action = min(action) FILTER (q_value >= best - 1e-9) OVER (PARTITION BY discount_pct, state_id) AS is_greedy
FROM solved
