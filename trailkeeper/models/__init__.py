"""Sketches and statistical models of the audit trail."""
