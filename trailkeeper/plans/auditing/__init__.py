"""Account activity reports."""
