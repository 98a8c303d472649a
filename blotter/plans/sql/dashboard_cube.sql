SELECT grouping(year, primary_type, district)::INT AS level, year, primary_type, district,
       count(*) AS incidents, count(DISTINCT case_number) AS cases, count(*) FILTER (arrest) AS arrests,
       count(*) FILTER (incidents.domestic) AS domestic, avg(arrest::INT) AS arrest_share
FROM incidents
GROUP BY CUBE (year, primary_type, district)
HAVING count(*) > 0
