WITH steps AS (SELECT * FROM $distinct_steps WHERE env = 'pole' AND has_state)
SELECT
    a.episode_id,
    a.step,
    [a.state, b.state, c.state] AS states,
    [a.action, b.action, c.action] AS actions,
    [a.reward, b.reward, c.reward] AS rewards,
    c.done AS ends_episode
FROM steps AS a
JOIN steps AS b ON b.episode_id = a.episode_id AND b.step = a.step + 1
JOIN steps AS c ON c.episode_id = a.episode_id AND c.step = a.step + 2
WHERE NOT a.done AND NOT b.done
