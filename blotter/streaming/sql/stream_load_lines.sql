SELECT file_name,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'accepted' AND f[6] = 'HOMICIDE') AS homicides
FROM judged_lines
GROUP BY file_name
