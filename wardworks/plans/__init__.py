"""The persisted warehouse and the jobs that build and refresh it."""
