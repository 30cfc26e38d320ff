"""Composed runs and the jobs that bind tables to operators."""
