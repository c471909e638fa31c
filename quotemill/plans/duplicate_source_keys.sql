-- Match keys repeated within a delivery batch, and whether they match a staged row.
SELECT b.batch_id, b.date, b.volume, b.Name, count(*) AS n_rows,
       EXISTS (SELECT 1 FROM staged_prices s
               WHERE s.date = b.date AND s.volume = b.volume AND s.Name = b.Name) AS matches_target
FROM price_bars b
WHERE b.date IS NOT NULL AND b.volume IS NOT NULL AND b.Name IS NOT NULL
GROUP BY b.batch_id, b.date, b.volume, b.Name
HAVING count(*) >= 2
