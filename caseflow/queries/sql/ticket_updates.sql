-- The cleaned rows of tickets, with all columns and their step.
-- uses: clean_log, event_traces
SELECT c.*, t.step FROM clean_log c JOIN event_traces t USING (line_no) WHERE t.step IS NOT NULL
