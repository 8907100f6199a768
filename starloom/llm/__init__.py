"""Text corpus preparation for language model training: filtering, deduplication, tokenization and archiving.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Web page operators expect
``page_id``, ``url`` and ``html``. ``queries`` applies each operator to the tables in a corpus directory.
"""
