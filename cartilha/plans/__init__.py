"""The literacy jobs. Each takes a session and the location of the input tables.

Those that write something also take ``output_dir``, the root of a ``Workspace``.
"""
