"""Operations on text corpora and web pages for preparing training data."""
