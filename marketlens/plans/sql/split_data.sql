SELECT user_id, CASE WHEN user_id % 5 = 0 THEN 'test' ELSE 'train' END AS split, CAST(user_id % 5 AS INTEGER) AS fold FROM signups
