"""Column expressions shared by the jobs: calendar fields, text rules, dense ids."""
