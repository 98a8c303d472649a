-- The incidents with their wall time.
SELECT *, timezone('US/Central', timezone('UTC', date)) AS local_ts FROM incidents
