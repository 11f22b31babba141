"""Generic DataFrame operators that do not depend on any particular table.

Each one stays distributed under data skew, when a single key holds a large share of the rows.
"""
