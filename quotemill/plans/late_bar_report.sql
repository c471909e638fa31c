-- Per delivery batch: first arrival, rows, new trading days, late bars, oldest date.
WITH first AS (SELECT batch_id, min(received_at) AS first_received FROM price_bars GROUP BY batch_id)
SELECT p.batch_id, f.first_received, count(*) AS rows,
       count(*) FILTER (WHERE p.date > DATE '2018-12-31') AS new_rows,
       count(*) FILTER (WHERE p.date IS NOT NULL AND p.date < CAST(f.first_received AS DATE) - INTERVAL 7 DAY) AS late_rows,
       min(p.date) AS oldest_date
FROM price_bars p JOIN first f USING (batch_id)
GROUP BY p.batch_id, f.first_received
