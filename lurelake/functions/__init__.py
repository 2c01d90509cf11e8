"""Column expressions shared by the jobs: hashing, addresses, time, text."""
