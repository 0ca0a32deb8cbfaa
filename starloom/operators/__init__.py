"""DataFrame-to-DataFrame operators: dedup, profiles, rules, constraints, joins, quality."""
