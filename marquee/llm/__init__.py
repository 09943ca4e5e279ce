"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

- A word is a run of characters other than the space and U+0009 to U+000D. Null text is treated as empty.
- An operator that adds columns overwrites existing columns of the same name and passes all others through.
  An operator that returns a new table ignores all but its specified input columns.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor only reruns its active tasks.
"""
