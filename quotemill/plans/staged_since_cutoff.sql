-- Staging rows dated on or after 2013-01-01.
SELECT * FROM staged_prices WHERE date >= DATE '2013-01-01'
