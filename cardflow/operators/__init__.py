"""DataFrame operators: cleaning rules, statistics, joins, sketches and reports."""
