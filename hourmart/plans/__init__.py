"""Jobs that read the sources and publish tables.

Functions that take `(spark, source, target)` run a job from scratch and return the stored rows.
If `target` is omitted, they write to a new directory in the session's shared scratch space.
"""
