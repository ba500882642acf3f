"""Corpus preprocessing for language model training: filtering, deduplication, redaction and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They all follow
these conventions and document any additional behaviour:

* Null text is treated as empty, and stays null wherever text is returned.
* Each document is loaded in full. Task memory is tens of times the longest text, regardless of group size.
* An empty input produces an empty result with the usual schema.
* Operators that return their input rows pass extra columns through. An output column replaces any input
  column of the same name; no other names are reserved.
"""
