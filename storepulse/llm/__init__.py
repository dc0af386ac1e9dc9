"""Jobs that prepare web text for language-model training.

Each module holds one operator and the query that applies it to a folder of
tables.  Nothing else in the library imports this package.
"""
