-- Per city: readings, late (written over an hour after the event) and early writes, max and mean delay.
WITH l AS (SELECT city, epoch_us(ingested_at) - epoch_us("timestamp") AS lag FROM raw_weather)
SELECT city, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE lag > 3600000000) AS BIGINT) AS late_readings,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS early_readings,
       max(lag) / 1000000 AS max_lag_seconds, avg(lag) / 1000000 AS avg_lag_seconds
FROM l GROUP BY city
