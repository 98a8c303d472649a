-- Repeated rows stay.
SELECT * FROM local_incidents WHERE primary_type = 'HOMICIDE'
