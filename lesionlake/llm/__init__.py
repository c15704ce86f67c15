"""Operators that prepare a text corpus for language-model training.

Documents are rows with a ``doc_id`` and a ``text``; pages have a ``page_id``, a ``url`` and ``html``. Unless
documented otherwise, null text is treated as empty, each input row produces one output row, other columns pass
through, and an added column replaces any input column of the same name.
"""
