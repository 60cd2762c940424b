"""Column expressions shared by the reports and the table changes."""
