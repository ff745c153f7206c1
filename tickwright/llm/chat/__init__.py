"""Convert reply trees into training conversations using only built-in Spark functions."""
