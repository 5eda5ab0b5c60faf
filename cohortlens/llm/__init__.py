"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions;
:mod:`cohortlens.llm.jobs` applies them to the tables of a data folder.
"""
