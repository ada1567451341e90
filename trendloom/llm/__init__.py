"""Corpus preprocessing for language model training: scoring, filtering, deduplication, packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

* Rows with a null id are ignored, since they cannot be identified in the output.
* Each id identifies one text. Duplicate rows are allowed; each operator documents their handling.
* Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
* Texts are always processed in full, regardless of length.
* Empty input produces empty output with the usual schema.
* Other columns are never read, so their names cannot conflict. Filters pass them through unchanged.
"""
