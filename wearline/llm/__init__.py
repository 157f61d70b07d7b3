"""Text corpus preparation for language model training: cleaning, deduplication, mixing and tokenisation.

Operators take a DataFrame of documents with a ``text`` column. Those that match documents to each other or to labels
also require a bigint ``doc_id``. Unless documented otherwise, an operator returns every input row, including
duplicates, with its result columns added. Result columns overwrite input columns of the same name, all other columns
pass through, and an empty input produces an empty result.
"""
