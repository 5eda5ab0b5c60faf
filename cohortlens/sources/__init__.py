"""Inputs and outputs: raw layout, raw-line parsing, ZIP deliveries, tables, report files."""
