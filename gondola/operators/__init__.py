"""Relational operators of the reports: filters, joins, aggregates, lookups, hierarchy walks."""
