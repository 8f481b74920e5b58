"""Column expressions: labels, shares, relation types, vertex ids and text escaping."""
