"""Operators that prepare text corpora for training language models.

Extraction     ``main_text``
Filtering      ``quality_rules``, ``importance``, ``suffix_tree``
Deduplication  ``near_duplicates``, ``line_dedup``, ``passages``, ``periodic_runs``
Selection      ``mixing``, ``neighbours``
Phrase mining  ``collocations``
Tokenization   ``bpe``, ``token_files``

``queries`` applies each operator to the tables in a data directory, and ``python -m optionbook.llm`` runs those
jobs from the command line. The remaining modules are shared helpers.
"""
