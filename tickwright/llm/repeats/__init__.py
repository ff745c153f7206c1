"""Exact substring deduplication using a distributed enhanced suffix array.

``suffixes`` selects and sorts the suffixes at which a long repeat can start, ``intervals`` scans
them for maximal repeats, and ``removal`` removes all but the first occurrence from the texts.
"""
