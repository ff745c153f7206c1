"""Scalar and aggregate expressions shared by the operators.

The helpers take and return Spark SQL strings. Feature tables have dozens of generated columns, and
one parsed string per column builds a plan about thirty times faster than chained ``Column`` calls.
"""
