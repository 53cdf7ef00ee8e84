"""Batch jobs.

Each takes a session and a ``source`` folder and returns a DataFrame. Jobs that modify tables also
take a ``target`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
Jobs that take ``settings`` default to those set by ``clipscribe.settings.configure``.
The source is never modified. ``sql/`` defines each job's result in plain SQL.
"""
