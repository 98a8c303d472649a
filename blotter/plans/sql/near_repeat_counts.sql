WITH events AS (
    SELECT DISTINCT unique_key, date, radians(longitude) AS x, radians(latitude) AS y
    FROM homicide_rows
    WHERE date IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
), pairs AS (
    SELECT a.unique_key, epoch_us(a.date) - epoch_us(b.date) AS micros
    FROM events a JOIN events b ON b.date < a.date AND b.date >= a.date - INTERVAL 336 HOUR
    WHERE sin((a.y - b.y) / 2) ^ 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ^ 2 <= sin(200 / 2 / 6371000) ^ 2
)
SELECT unique_key, count(micros) AS forerunners, min(micros) // 60000000 AS minutes_since
FROM events LEFT JOIN pairs USING (unique_key)
GROUP BY unique_key
