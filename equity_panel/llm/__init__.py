"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface; ``queries``
holds the jobs that apply them to whole tables.  Nothing outside this
subpackage imports it.
"""
