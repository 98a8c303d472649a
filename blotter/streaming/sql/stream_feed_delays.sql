SELECT published_at::DATE AS published_day, count(*) AS deliveries, count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (is_deleted) AS withdrawals,
       count(DISTINCT change_id) FILTER (published_at > updated_on + INTERVAL 24 HOUR) AS late,
       floor(max(epoch_us(published_at) - epoch_us(updated_on)) / 1000000)::BIGINT AS max_delay_seconds
FROM incident_changes
GROUP BY published_day
