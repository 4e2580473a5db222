"""The batch jobs. Each takes a session and a source, and returns a DataFrame.

A job that stores something takes an ``output`` folder; without one it writes to a new folder in
the cluster's shared scratch space. The ``sql`` folder beside a job states its result in plain SQL.
"""
