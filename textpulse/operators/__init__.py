"""DataFrame -> DataFrame steps: capture, cleaning and terms, case reports, lookup joins."""
