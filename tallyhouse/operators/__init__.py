"""Reusable DataFrame operators, parameterized by column name and independent of the banking domain."""
