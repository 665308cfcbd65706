"""Generic DataFrame operators: column conforming, dedup, ranking, joins,
distributions. None of them knows about patents."""
