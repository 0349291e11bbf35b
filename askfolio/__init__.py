"""Document question answering, answer evaluation and survey summaries as Spark jobs."""

__version__ = "0.1.0"
