"""LLM training data preparation: text extraction, filtering, tokenization and layout.

Document transforms read ``doc_id`` and ``text``. Transforms that add columns overwrite input columns
of the same name and pass all others through unchanged, whatever their names. Empty input produces
an empty result with the usual output schema.
"""
