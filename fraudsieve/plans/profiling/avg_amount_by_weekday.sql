SELECT day_of_week, avg(amount) AS avg_amount FROM history_rows GROUP BY ALL
