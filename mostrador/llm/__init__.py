"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

* Operators read only their documented columns, so extra columns may have any name. Functions that
  filter or upsample documents return all input columns unchanged.
* Null text is treated as empty, and texts of any length are processed without truncation.
* Ids may be null or duplicated. Reports still have one row per input row.
* Empty input produces an empty result with the usual schema.
* Intermediate results are written under ``spark.checkpoint.dir`` and survive executor loss.

Nothing else in the library depends on this package.
"""
