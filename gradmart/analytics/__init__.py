"""Reports on study costs, salaries, and how the two compare."""
