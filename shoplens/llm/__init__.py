"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them
to whole tables. Operators land intermediate results in the session's shared
checkpoint folder, so a lost executor only costs the tasks it was running.
"""
