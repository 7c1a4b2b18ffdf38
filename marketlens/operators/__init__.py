"""Table-level operators shared by the jobs: skew-safe joins and profile shaping."""
