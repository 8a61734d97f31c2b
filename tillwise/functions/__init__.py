"""Column expressions for itemsets, rule formatting, rule measures, vectors and UTC dates."""
