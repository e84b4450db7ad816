"""Column rules shared by the jobs, and their SQL registration."""
