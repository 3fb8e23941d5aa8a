SELECT stop_id, customer_id, depot, delivery_date, CAST(date_diff('day', DATE '2024-06-03', delivery_date) AS INTEGER) AS days_left
FROM delivery_stops WHERE date_diff('day', DATE '2024-06-03', delivery_date) IN (1, 3, 5, 7)
