"""Structured Streaming jobs.

Each job takes a session, ``data_dir`` and an optional ``output_dir``, processes the available
input files, and returns the current contents of its output table. When restarted with the same
``output_dir``, it resumes from its checkpoint and processes only new files.
Results are independent of arrival order and micro-batch boundaries.
"""
