"""Text corpus preprocessing for language model training.

Operators read only their documented columns (usually `doc_id` and `text`), so inputs may contain
extra columns with any name. Null text is always treated as an empty string. Nothing else in the
library depends on this package.
"""
