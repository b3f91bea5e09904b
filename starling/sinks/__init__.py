"""Delivery of published records to files, JDBC tables or client callbacks."""
