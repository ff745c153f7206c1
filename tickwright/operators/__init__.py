"""Reusable DataFrame transformations. They read no files and take their settings as arguments."""
