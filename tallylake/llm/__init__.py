"""Text corpus preparation for language model training: extract, filter, deduplicate, tokenize.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as empty, each input row produces one output row even if
its id is null or duplicated, empty input produces empty output, and an output column overwrites an
input column of the same name. Each text is always processed in full by a single task.
"""
