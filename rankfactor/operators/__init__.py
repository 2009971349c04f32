"""Table operators: graph tables, propagation and PageRank, factorization, scoring."""
