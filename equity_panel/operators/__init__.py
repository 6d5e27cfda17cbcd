"""DataFrame operators: landing, returns, reshaping, joins and reports."""
