"""Sources and sinks: stored tables, CSV exports and workbook sheets."""
