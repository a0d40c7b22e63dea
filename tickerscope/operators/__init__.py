"""Reusable DataFrame operators: joins, rankings, reply parsing, graph groups."""
