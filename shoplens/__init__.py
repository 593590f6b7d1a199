"""shoplens: e-commerce activity and text-stream analytics on Spark DataFrames.

Modules
-------
functions   column expressions (tokenising, id lists, strict times, order JSON, packed records)
operators   DataFrame-to-DataFrame building blocks (cohort filter, event expansion, ranking, ...)
sources     table, stream, topic and socket readers, plus sinks (console, topic, key-value hash)
plans       end-to-end batch jobs that read the tables under a folder and return a result
streaming   Structured Streaming jobs (running totals, per-batch counts, windows) and their runner
jobs        name -> job catalogue behind the command line (``python -m shoplens``)
"""

from shoplens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
