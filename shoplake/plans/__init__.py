"""Table dependencies and the jobs that build, refresh and list tables."""
