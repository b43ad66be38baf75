"""Sources and sinks: stored tables, landed documents and exports."""
