-- Staging with its yyyy-MM month.
SELECT *, strftime(date, '%Y-%m') AS month FROM staged_prices
