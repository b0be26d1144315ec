"""Prepare text for language model training: extract, filter, deduplicate, score and pack.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Null text is treated as an empty string, and empty input produces an empty result.
- Rows with the same id and text are one document, and each receives that document's result.
  Rows with the same id but different text are separate documents. Null ids sort last.
- Operators that add columns overwrite columns of the same name and pass the rest through.
"""
