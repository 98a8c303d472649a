SELECT count(*) AS crimes, monthname(local_ts) AS available_months, year FROM homicide_rows GROUP BY ALL
