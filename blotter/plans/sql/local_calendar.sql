SELECT DISTINCT unique_key, local_ts, strftime(local_ts, '%Y-%m-%d') AS dates, hour(local_ts)::INT AS hour,
       dayname(local_ts) AS day, monthname(local_ts) AS month, year(local_ts)::INT AS local_year,
       year != year(local_ts) AS year_differs
FROM local_incidents
