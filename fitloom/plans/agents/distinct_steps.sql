-- Each logged step once, with a missing reward counted as 0.
SELECT DISTINCT
    * REPLACE (if(isfinite(reward), reward, 0) AS reward),
    coalesce(len(state) = 4 AND len([x FOR x IN state IF isfinite(x)]) = 4, false) AS has_state,
    coalesce(len(next_state) = 4 AND len([x FOR x IN next_state IF isfinite(x)]) = 4, false) AS has_next_state
FROM episode_steps
