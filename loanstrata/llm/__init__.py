"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators follow these conventions:

- They process full texts and all rows. Only models and indexes are fitted on a sample, of a documented size.
- Null text is treated as an empty string, and empty input returns an empty DataFrame with the usual schema.
- Columns that an operator does not use may have any name. When they are passed through, an output column
  overwrites any input column of the same name.
- Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor reruns only its own tasks.
"""
