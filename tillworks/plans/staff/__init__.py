"""Employee jobs: salaries, names and the reporting hierarchy."""
