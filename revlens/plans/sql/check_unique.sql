-- Account ids occurring more than once.
SELECT account_id, count(*) AS n FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
