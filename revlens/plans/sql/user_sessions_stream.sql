-- Sessions of every user: runs of events less than 30 minutes apart.
WITH e AS (
  SELECT DISTINCT event_id, user_id, workspace_id, action, ts FROM user_activity WHERE user_id IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts < lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) + INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS opens FROM e
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (action = 'recipe_run') AS recipe_runs, count(DISTINCT workspace_id) AS workspaces
FROM numbered GROUP BY user_id, session
