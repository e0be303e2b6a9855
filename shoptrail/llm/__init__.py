"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Operators take a DataFrame of documents, with `doc_id`
and `text` columns by default, and describe their edge-case handling in their docstrings.
"""
