"""Column expressions shared by the jobs: lenient casts, text rules and labels."""
