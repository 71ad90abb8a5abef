"""Fixtures of the corpus tests; the session comes from the suite's own conftest."""
