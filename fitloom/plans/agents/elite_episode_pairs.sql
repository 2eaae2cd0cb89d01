WITH steps AS (
    SELECT *, sum(reward) OVER (PARTITION BY episode_id) AS episode_score FROM $distinct_steps WHERE env = 'pole'
)
SELECT
    own.episode_id,
    own.step,
    prior.next_state AS observation,
    [1 - own.action, own.action] AS one_hot,
    own.episode_score
FROM steps AS own
JOIN steps AS prior ON prior.episode_id = own.episode_id AND prior.step = own.step - 1
WHERE own.episode_score >= 60 AND own.action IN (0, 1) AND prior.has_next_state
