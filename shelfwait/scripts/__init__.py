"""Execution of staff-written SQL scripts: statement parsing, staging tables and SQL functions."""
