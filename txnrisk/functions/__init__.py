"""Column expressions and schemas shared by every job."""
