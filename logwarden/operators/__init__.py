"""DataFrame-to-DataFrame transforms: parsers, rules, windows, joins and metrics."""
