"""The feed's jobs and reports, each a function of a session and a table folder.

Every plan reads its input tables from the folder it is given and returns a DataFrame;
jobs that write tables keep them under a new run folder below ``spark.checkpoint.dir``
and return what they wrote, read back.
"""
