-- Fetches that answered 200 without error, unchanged.
SELECT * FROM responses WHERE status = 200 AND error IS NULL
