"""Jobs that write tables, models and documents, and return their output.

Each job takes an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir`` for ad hoc runs.
Output is versioned (see ``sources.versions``), so any job can be safely rerun after an interruption.
"""
