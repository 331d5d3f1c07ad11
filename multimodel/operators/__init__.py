"""DataFrame operators: relational, integrity, changes, nesting, graph, words and user functions."""
