"""General DataFrame operators: filters, joins, merges, checks, calendar, layout."""
