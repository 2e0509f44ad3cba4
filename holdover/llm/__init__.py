"""Text corpus preparation for training: filtering, deduplication, mixing, formatting and token files.

Documents are DataFrames with ``doc_id`` (long) and ``text`` columns. All operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Every row is a separate document, even if its ``doc_id`` is null or duplicated.
* An output column overwrites an input column of the same name; other extra columns are allowed.
* An empty input produces an empty result with the normal output schema.
* Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
