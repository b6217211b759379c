"""Training-data operators: filter, deduplicate, count, tokenise, pack and format text.

Each module holds one operator with its own general interface; ``queries`` holds
thin jobs over a folder of tables.  Operators select the columns they are told to
use, so other columns of a table, whatever their names, never matter.
"""
