"""Operations that clean, judge and tokenize text corpora for training language models."""
