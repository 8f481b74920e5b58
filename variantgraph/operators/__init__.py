"""DataFrame operators: relations, graphs, components, traversal, metrics and set mining."""
