"""Corpus preprocessing for language model training: filtering, deduplication, redaction and packing.

Nothing else in the library depends on this package. Unless documented otherwise, its operators follow these rules:

* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* Operators that add columns return one row per input row, including duplicates. Other input columns pass
  through, unless an output column of the same name overwrites them.
"""
