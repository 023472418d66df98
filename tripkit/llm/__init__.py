"""Preparing text for language-model training: cleaning, de-duplication, tokens and archives.

Every operator takes DataFrames and returns DataFrames. ``tripkit.llm.jobs``
applies them to the tables of a folder.
"""
