"""Query-level jobs, each a lazy DataFrame transformation over the input tables."""
