-- What applying delivery batch 1 to staging would change.
WITH src AS (SELECT * FROM price_bars WHERE batch_id = 1),
t_keys AS (SELECT date, volume, Name, count(*) AS t_n FROM staged_prices
           WHERE date IS NOT NULL AND volume IS NOT NULL AND Name IS NOT NULL GROUP BY ALL),
s_keys AS (SELECT date, volume, Name, count(*) AS s_n FROM src
           WHERE date IS NOT NULL AND volume IS NOT NULL AND Name IS NOT NULL GROUP BY ALL),
matched AS (SELECT t_n, s_n FROM t_keys JOIN s_keys USING (date, volume, Name))
SELECT CAST(1 AS BIGINT) AS batch_id,
       (SELECT count(*) FROM src) AS source_rows,
       (SELECT coalesce(sum(s_n), 0) FROM matched) AS matched_source_rows,
       (SELECT count(*) FROM src) - (SELECT coalesce(sum(s_n), 0) FROM matched) AS inserted_rows,
       (SELECT coalesce(sum(t_n), 0) FROM matched) AS updated_target_rows,
       (SELECT count(*) FROM staged_prices) - (SELECT coalesce(sum(t_n), 0) FROM matched) AS unchanged_target_rows,
       (SELECT count(*) FROM staged_prices) + (SELECT count(*) FROM src)
         - (SELECT coalesce(sum(s_n), 0) FROM matched) AS result_rows,
       coalesce((SELECT bool_or(s_n > 1) FROM matched), false) AS would_fail
