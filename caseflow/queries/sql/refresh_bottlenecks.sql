-- The transitions of the log beside those of the merged log.
-- uses: process_bottlenecks, process_bottlenecks with merged_log as raw_log
SELECT incident_state, next_state,
       coalesce(earlier.frequency, 0) AS previous_frequency, earlier.avg_duration_hrs AS previous_avg_hrs,
       coalesce(later.frequency, 0) AS frequency, later.avg_duration_hrs
FROM process_bottlenecks earlier FULL JOIN process_bottlenecks_of_merged_log later USING (incident_state, next_state)
