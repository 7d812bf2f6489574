"""Data quality rules, standard rule suites and the quality gate at the end of a pipeline run."""
