"""Operations for preparing language-model training text from a documents table.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
further columns) and returns a DataFrame; nothing here keeps whole columns on
the driver. Modules whose docstring says so use only DataFrame functions.
"""
