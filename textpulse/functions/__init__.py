"""Column -> Column expressions (text decoding, keyword tagging, spam rules, cleaning, casts) and
helpers that evaluate an expensive expression once per row (``once``)."""
