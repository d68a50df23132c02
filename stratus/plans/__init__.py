"""End-to-end jobs.  Each takes a session and the folder holding the input tables, does its
writes, and returns a DataFrame over what it stored."""
