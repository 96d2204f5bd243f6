"""Operations on text, page and embedding tables for preparing language-model training data.

Each module holds one operation with its own general interface; ``jobs`` applies
them to the tables of one folder.
"""
