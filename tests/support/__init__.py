"""Test data and pure-Python reference implementations of the jobs, which share no code with the library."""
