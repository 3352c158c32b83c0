"""Generic DataFrame operators: dedup, unnesting, merges, graph and history steps."""
