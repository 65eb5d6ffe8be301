"""Operators that turn a document corpus into language model training data.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, even if its ``doc_id`` is null or duplicated;
- other columns pass through, but are overwritten by output columns of the same name;
- empty input produces empty output with the usual output schema.

Nothing outside this package imports it.
"""

from forgepulse.session import register_pickle_by_value

register_pickle_by_value(__name__)
