"""Column-level building blocks: bands, labels, selection predicates, shares."""
