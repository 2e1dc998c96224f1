"""Dashboard and analyst queries, implemented as DataFrame transformations."""
