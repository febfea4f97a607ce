-- The 25 most frequent transitions.
-- uses: process_bottlenecks
SELECT row_number() OVER (ORDER BY frequency DESC, incident_state, next_state)::INT AS transition_rank, *
FROM process_bottlenecks
QUALIFY transition_rank <= 25
