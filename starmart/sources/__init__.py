"""Sources and sinks: operational tables, delimited files and the warehouse store."""
