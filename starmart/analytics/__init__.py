"""Reports and predictions on top of the warehouse.

Functions take source tables (``raw``) or a star schema (``star``), keyed by table name.
The tables do not need to be materialized.
"""
