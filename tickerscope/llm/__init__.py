"""Operations for preparing language-model training text.

Every operator takes DataFrames and returns DataFrames; texts are handled
whole, a NULL text counts as empty, and columns an operator does not name are
ignored, so clashing names in them do no harm.
"""
