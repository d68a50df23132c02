"""Operators that prepare web text for training language models: near-duplicate and line
deduplication, quality rules, benchmark decontamination, tokenising, chat formatting, WARC
archives, main-text extraction, surrogates for personal data and token counts under edits."""
