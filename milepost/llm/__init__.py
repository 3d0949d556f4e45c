"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``; pages are rows with ``page_id``, ``url`` and ``html``. Each operator
reads only the columns it specifies, so other input columns can't collide with its own. Document filters return
the retained rows with all columns unchanged. Empty input produces an empty result.
Nothing else in Milepost imports this package.
"""
