"""File readers for raw inputs and sinks for exporting results to downstream tools."""
