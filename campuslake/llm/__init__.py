"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and tokenization.

The rest of the library does not depend on this package. Operators read only the columns that they reference, so
other columns may have any name. Filters pass those other columns through unchanged.
"""
