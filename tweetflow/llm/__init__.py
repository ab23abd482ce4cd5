"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents: quality rules, near-duplicate
groups, benchmark decontamination, personal data, secrets, licences, URL verdicts,
toxicity, mixing by source, packed token files, ranked search, main text of web pages, and
periodic runs of words.  :mod:`tweetflow.llm.queries` applies
them to the stored tables.
"""
