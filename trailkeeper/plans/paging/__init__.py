"""Pagination and daily listings of the audit trails."""
