"""Operators that prepare text for language-model training, and exact
vector search.  Nothing else in the library depends on this package."""
