"""Operators that prepare text corpora for training language models.

They read the `doc_id` and `text` columns and ignore all others, regardless of name. Null text is
treated as an empty string, and text is never truncated. Row-wise operators return one output row per
input row. Operators that compare documents require unique ids, so they drop rows with a null id and
deduplicate the rest by id (see `corpus.deduplicate_by_id`).
"""
